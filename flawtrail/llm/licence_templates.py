"""Common licence notice templates for ``licences.scan_licences``. Key phrases are enclosed in brackets."""

from flawtrail.llm.licences import Template

# Names that identify a licence family anywhere in a document.
FAMILY_NAMES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

_BSD_CONDITIONS = """[Redistribution and use in source and binary forms], with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code [must retain the above copyright
    notice], this list of conditions and the following disclaimer. Redistributions in binary form [must reproduce the
    above copyright notice], this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the"""

# Licence grants and standard headers, keyed by lowercase SPDX identifier.
_NOTICE_TEXTS = {
    "0bsd": """Permission to use, copy, modify, and/or distribute this software for any purpose [with or without fee is
        hereby granted. The software is provided] "as is" and the author disclaims all warranties""",
    "all-rights-reserved": "All rights reserved",
    "apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); [you may not use this file except
        in compliance with the License]. You may obtain a copy of the License at
        www.[apache.org/licenses/LICENSE-2.0]""",
    "bsd-2-clause": f"{_BSD_CONDITIONS} [distribution. This software is provided]",
    "bsd-3-clause": f"""{_BSD_CONDITIONS} distribution. Neither the name of the copyright holder nor the names of its
        contributors may be used to [endorse or promote products] derived from this software without specific prior
        written permission""",
    "bsl-1.0": """Permission is hereby granted, free of charge, [to any person or organization obtaining a copy of the
        software] and accompanying documentation covered by this license (the "Software") to use, reproduce, display,
        distribute, execute, and transmit the Software""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose [with or without fee is
        hereby granted, provided that] the above copyright notice and this permission notice appear in all copies""",
    "mit": """[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and
        associated documentation files (the "Software"), [to deal in the Software without restriction], including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software""",
    "mpl-2.0": """This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of
        the MPL was not distributed with this file, You can obtain one""",
    "unlicense": """This is [free and unencumbered software released into the public domain]. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software""",
    "zlib": """Permission is granted to anyone to use this software for any purpose, including commercial applications,
        and to [alter it and redistribute it freely], subject to the following restrictions: [The origin of this
        software must not be misrepresented]""",
}
_GNU_HEADER = """you can redistribute it and/or modify it under the terms of the [GNU {name} License] as published by
    the Free Software Foundation, either [version {version} of the License]"""
_GNU_LICENCES = {
    "gpl-2.0": ("General Public", "2"),
    "gpl-3.0": ("General Public", "3"),
    "lgpl-2.1": ("Lesser General Public", "2.1"),
    "lgpl-3.0": ("Lesser General Public", "3"),
    "agpl-3.0": ("Affero General Public", "3"),
}
_TITLES = {
    "apache-2.0": "Apache License, Version 2.0",
    "bsl-1.0": "Boost Software License, Version 1.0",
    "cc0-1.0": "CC0 1.0",
    "epl-2.0": "Eclipse Public License 2.0",
    "mpl-2.0": "Mozilla Public License Version 2.0",
}
_CREATIVE_COMMONS = {
    "cc-by-4.0": "Attribution",
    "cc-by-sa-4.0": "Attribution-ShareAlike",
    "cc-by-nd-4.0": "Attribution-NoDerivatives",
    "cc-by-nc-4.0": "Attribution-NonCommercial",
    "cc-by-nc-sa-4.0": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd-4.0": "Attribution-NonCommercial-NoDerivatives",
}


def standard_templates() -> list[Template]:
    """Return ``FAMILY_NAMES`` followed by templates for the notices, titles and SPDX tags of common licences."""
    notices = [*_NOTICE_TEXTS.items(), *_TITLES.items()]
    for label, (name, version) in _GNU_LICENCES.items():
        notices.append((label, _GNU_HEADER.format(name=name, version=version)))
        notices.append((label, f"GNU {name} License, version {version}"))
    for label, terms in _CREATIVE_COMMONS.items():
        notices += [(label, label), (label, f"Creative Commons {terms} 4.0")]
    identifiers = sorted({label for label, _ in notices} - {"all-rights-reserved"})
    notices += [(label, f"SPDX-License-Identifier: {label}") for label in identifiers]
    return [*FAMILY_NAMES, *(Template(*notice) for notice in notices)]
