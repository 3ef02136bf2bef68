-- The ID grammar as an RE2 pattern, in which Unicode digits and white space must be spelled out.
replace(
    '(?i)CVE[-_][0-9]{4}[-_][0-9]+|CVE.?,\s+.?[0-9]{4}-[0-9]+|CVE\s+:\s+[0-9]{4}-[0-9]+|VU#[0-9]{2,}'
    || '|(?:EUVD|GSD)[-_][0-9]{4}[-_][0-9]+|(?:BID|OSVDB)-\p{Nd}+|(?:BID|OSVDB).?,\s+.?[0-9]+'
    || '|ICSA-[0-9]{2}-[0-9]+-[0-9]+[A-Z]|(?:UVI|ZSL)-[0-9]{4}-[0-9]+|(?:MS|ZDI-)[0-9]{2}-[0-9]+|ZDI-CAN-[0-9]+'
    || '|CNVD[-_](?:\p{Nd}|C[-_])[0-9]{4}[-_][0-9]+|CNNVD[-_][0-9]{6}[-_][0-9]+|GHSA(?:[-_][A-Z0-9]{4}){3}'
    || '|securityfocus\.com/bid/\p{Nd}+|kb\.cert\.org/vuls/id/\p{Nd}+'
    || '|bugs\.chromium\.org/p/project-zero/issues/detail\?id=\p{Nd}+'
    || '|code.google.com/p/google-security-research/issues/detail\?id=\p{Nd}+',
    '\s', {{space_class}}
)
