"""Synthetic findings that bootstrap the secret scanner's model until analysts have labelled real ones.

Every value is derived from a hash of a row number; none is or ever was a real credential.
"""

from pyspark.sql import DataFrame, SparkSession

from flawtrail.llm.secrets import CONTEXT_CHARS, DICTIONARY, sql_literal

# Template syntax: <a|b> is a choice, <word> a dictionary word, and <hex 8 12> 8 to 12 random characters of that class.
_ASSIGN = """<=| = |: |:    |="| = "|: "|='| = '|": ">"""
_SECRET_NAME = "<password|PASSWORD|db_password|passwd|pwd|secret|client_secret|token|TOKEN|api_key|apiKey|auth_token>"
_HARMLESS_NAME = "<commit|sha256|sha1|md5|checksum|digest|hash|uuid|id|request_id|version|etag|revision|integrity>"
_NAMED_SECRET = _SECRET_NAME + _ASSIGN
_NAMED_PASSWORD = "<password|DB_PASSWORD|passwd|pwd|pass|passphrase|secret>" + _ASSIGN
_QUOTED_PASSWORD = """<password|passphrase|PASSPHRASE|secret>< = "|: "|='|": ">"""
_SYMBOL = "<@|!|#|$|%|&|*|-|_|^|?|;>"
_KEY_LINE = "<\n|\\n|\r\n|\n    >"
_KEY_HEAD = f"-----BEGIN <|RSA |EC |OPENSSH |ENCRYPTED |PGP >PRIVATE KEY<|| BLOCK>-----{_KEY_LINE}"
_KEY_BODY = f"<base64 64 64>{_KEY_LINE}<base64 16 300>"
_KEY_END = f"{_KEY_LINE}-----END PRIVATE KEY-----"
_KEY_PREFIX = '<||key: |"private_key": "|data = ">'
_GENERIC_PREFIX = "<||||(|use |value: |key = |id=>"

# (text before, value, text after)
_SECRET_TEMPLATES = [
    (_NAMED_SECRET, "<hex 12 64>", ""),
    (_NAMED_SECRET, "<hex 12 24>", ""),
    (
        "<secret_key|SECRET_KEY|secret_key_base|SECRET_KEY_BASE|signing_key>" + _ASSIGN,
        "<hex 64 128>",
        "",
    ),
    (_NAMED_SECRET, "<HEX 16 40>", ""),
    (_NAMED_SECRET, "<alnum 10 48>", ""),
    (_NAMED_SECRET, "<base64 24 60><|=|==>", ""),
    (_NAMED_SECRET, "<upper 0 1><letters 4 8><digits 1 4><|!|#|*><letters 0 4>", ""),
    (_SECRET_NAME + "< | is | was |! | - >", "<hex 24 48>", ""),
    ("<Authorization: Bearer |Bearer |token >", "<alnum 24 60>", ""),
    (
        '<Authorization|authorization|Proxy-Authorization><: |": ">Basic ',
        "<base64 16 80><|=|==>",
        "",
    ),
    ("<postgres|mysql|https|amqp>://<word>:", "<alnum 8 24>", "@<word>.example"),
    (_GENERIC_PREFIX, "<AKIA|ASIA><upper 16 16>", ""),
    (_GENERIC_PREFIX, "<AKIA|ASIA><upper 16 16>", ""),
    (_GENERIC_PREFIX, "<ghp_|gho_|glpat-|sk_live_|sk-|AIza><alnum 20 40>", ""),
    (_GENERIC_PREFIX, "xox<b|p>-<digits 10 12>-<alnum 20 24>", ""),
    (_GENERIC_PREFIX, "eyJ<alnum 20 33>.eyJ<alnum 30 60>.<alnum 43 43>", ""),
    (_NAMED_PASSWORD, f"<alnum 1 9>{_SYMBOL}<alnum 5 9>", ""),
    (
        _NAMED_PASSWORD,
        f"<alnum 1 6>{_SYMBOL}<letters 3 6><digits 1 2>{_SYMBOL}<alnum 2 6><|!>",
        "",
    ),
    (_NAMED_PASSWORD, f"<Word><letters 0 3><digits 1 4>{_SYMBOL}", ""),
    (_QUOTED_PASSWORD, "<letters 4 8> <letters 3 8> <letters 4 8> <letters 4 8>", '"'),
    (
        _QUOTED_PASSWORD,
        "<upper 0 1><letters 2 7> <alnum 3 8> <letters 3 8><| ><digits 0 3><|!>",
        '"',
    ),
    (_KEY_PREFIX, _KEY_HEAD + _KEY_BODY + _KEY_END, ""),
    (_KEY_PREFIX, _KEY_HEAD + _KEY_BODY, ""),
    (
        _KEY_PREFIX,
        f"{_KEY_HEAD}Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,<HEX 32 32>\n\n{_KEY_BODY}{_KEY_END}",
        "",
    ),
]
_HARMLESS_TEMPLATES = [
    (_NAMED_SECRET, "<your|my|insert|replace|example|dummy>_<word><|_here>", ""),
    (
        _NAMED_SECRET,
        "<changeme|password|xxxxxxxx|********|undefined|REDACTED|0000000000000000|required>",
        "",
    ),
    (_NAMED_SECRET, "<${|$|%|{{><WORD>_<WORD><}|}}|>", ""),
    (_NAMED_SECRET, "<word>.<word><|()|(|[0]>", ""),
    (_SECRET_NAME + ": ", "<letters 6 12><|.>", ""),
    (
        "<example|sample|dummy|fake>< |_>" + _NAMED_SECRET,
        "<word>_<word>_<digits 1 5>",
        "",
    ),
    (
        _QUOTED_PASSWORD,
        "<Enter|Change|Forgot|Confirm|Invalid|Reset|type>< your | the | new | ><password|secret>",
        '"',
    ),
    (
        _QUOTED_PASSWORD,
        "<Password|The secret|Token> <is required|is too short|must not be empty|has expired>",
        '"',
    ),
    (
        "<email|mail|user|contact|login|from>" + _ASSIGN,
        "<letters 2 8><|.><digits 0 3>@<letters 4 8>.example",
        "",
    ),
    (_HARMLESS_NAME + _ASSIGN, "<hex 7 64>", ""),
    (_HARMLESS_NAME + _ASSIGN, "<base64 20 64><|=|==>", ""),
    (_HARMLESS_NAME + " ", "<hex 32 64>", ""),
    ("", "<hex 32 64>", ""),
    ("", "<HEX 16 40>", ""),
    ("<|||order |number: |id=>", "<digits 6 20>", ""),
    ("", "<digits 4 4>-<digits 4 4>-<digits 4 4>-<digits 4 4>", ""),
    ("<|id=|uuid: >", "<hex 8 8>-<hex 4 4>-<hex 4 4>-<hex 4 4>-<hex 12 12>", ""),
    ("<|new |class |name=>", "<word><Word><Word><Word><|2|V1>", ""),
    ("<|def |name: >", "<word>_<letters 3 9>_<word><|_2|_v1>", ""),
    ("<|export >", "<WORD>_<WORD>_<WORD>", ""),
    (
        "<https://example.|.|>",
        "<com|org|src>/<letters 2 9>/<word><-|/|_><digits 1 8>",
        "",
    ),
    ("<word>" + _ASSIGN, "<letters 6 16><|.|!>", ""),
    ("<word>" + _ASSIGN, "<upper 1 1><letters 4 9><digits 0 3>", ""),
    (
        "<date|time|at>" + _ASSIGN,
        "20<digits 2 2>-<digits 2 2>-<digits 2 2><|T10:00:00Z>",
        "",
    ),
]
_PATHS = "<|||src/app.py|notes.txt|config/app.yaml|docs/setup.md|tests/test_app.py|{}>"
_PROSE = "<letters 1 9> <letters 1 9><|,|.> <letters 1 4>"
_CHARACTERS = {
    "hex": "0-9a-f",
    "HEX": "0-9A-F",
    "digits": "0-9",
    "letters": "a-z",
    "upper": "A-Z2-7",
    "alnum": "A-Za-z0-9",
    "base64": "A-Za-z0-9+/",
}


def generate_seed_findings(
    spark: SparkSession, rows_per_template: int = 120
) -> DataFrame:
    """Generate labelled findings from each secret and false-positive template, for ``secrets.train_forest``."""
    templates = [
        (*template, _PATHS.format(".env"), True) for template in _SECRET_TEMPLATES
    ]
    templates += [
        (*template, _PATHS.format("poetry.lock|fixtures/a.json"), False)
        for template in _HARMLESS_TEMPLATES
    ]
    rows_sql = ", ".join(
        f"struct({sql_literal(f'{_PROSE} {before}')} AS before, {sql_literal(value)} AS value, "
        f"{sql_literal(f'{after} {_PROSE}')} AS after, {sql_literal(path)} AS path, {is_secret} AS is_secret)"
        for before, value, after, path, is_secret in templates
    )
    df = (
        spark.range(rows_per_template)
        .selectExpr("id", f"posexplode(array({rows_sql}))")
        .select("id", "pos", "col.*")
    )
    return df.selectExpr(
        f"{_fill_template_sql('value')} AS value",
        f"right({_fill_template_sql('before')}, {CONTEXT_CHARS}) AS before",
        f"{_fill_template_sql('after')} AS after",
        f"{_fill_template_sql('path')} AS path",
        "is_secret",
    )


def _fill_template_sql(column: str) -> str:
    """Build SQL that fills the template placeholders in ``column`` with pseudorandom values seeded per row."""
    seed = f"xxhash64(id, pos, '{column}', i)"

    def choice_sql(options: str) -> str:
        return f"{options}[pmod({seed}, size({options}))]"

    word = choice_sql(f"split({sql_literal(' '.join(DICTIONARY))}, ' ')")
    char_classes = ", ".join(
        f"'{kind}', '[^{characters}]'" for kind, characters in _CHARACTERS.items()
    )
    digests = " || ".join(f"sha2({seed} || '{salt}', 512)" for salt in "abcd")
    random_chars = f"regexp_replace(base64(unhex({digests})), map({char_classes})[split_part(slot, ' ', 1)], '')"
    length = choice_sql(
        "sequence(int(split_part(slot, ' ', 2)), int(split_part(slot, ' ', 3)))"
    )
    replacement = f"""CASE WHEN i % 2 = 0 THEN slot WHEN contains(slot, '|') THEN {choice_sql("split(slot, '[|]')")}
        WHEN slot = 'word' THEN {word} WHEN slot = 'Word' THEN initcap({word}) WHEN slot = 'WORD' THEN upper({word})
        ELSE left({random_chars}, {length}) END"""
    return f"array_join(transform(split({column}, '[<>]'), (slot, i) -> {replacement}), '')"
