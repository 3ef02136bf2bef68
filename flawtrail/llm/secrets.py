"""Detect credentials in text using only Spark expressions, with a random forest to filter out false positives.

A high-recall regex extracts candidates: private keys, assigned values and long tokens. The forest scores each on its
length, character transitions, dictionary coverage, document path and surrounding words. It is trained with MLlib on
labelled findings and then compiled into a SQL expression, so scoring and redaction need no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flawtrail.llm.frames import KEY, document_key, store

MAX_FINDINGS = 50_000
CONTEXT_CHARS = 48
# Words commonly found in identifiers and placeholders.
DICTIONARY = tuple(
    "access account admin api auth build cache change class client config content controller create data default "
    "demo docs dummy error event example factory fake file handler here http image index insert item key list local "
    "login manager model module name null number object page pass password path placeholder project read redacted "
    "replace report request response result sample secret server service session static string table test token type "
    "update user value version view your".split()
)

# Match through the END line. For a truncated key, match the headers and base64 body, allowing escaped line breaks.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z0-9 ]{0,30}PRIVATE KEY(?: BLOCK)?-----(?:(?:[^-]++|-(?!----[A-Z]))*+-----END [A-Z0-9 ]++-----"
    r"|(?:(?:\s|\\++[nr])*+(?:[A-Za-z-]++: [^\r\n\\]*+|(?:[A-Za-z0-9+/=]|\\/){16,}+))*+)"
)
# The first lookbehind avoids evaluating the expensive second one before every ordinary word.
_AFTER_ASSIGNMENT = r"(?<![\w.,] )(?<=[=:]>?[ \t]{0,32})"
_CREDENTIAL_NAME = r"""(?i:pass|pwd|secret|token|key|credential)[\w-]{0,12}["'\]]{0,2}[ \t]{0,16}:?[=:]>?[ \t]{0,16}"""
_URL_PASSWORD = r"""(?<=:)(?<=://[^\s/:@]{0,64}:)[^\s/"']{3,256}(?=@)"""
# Don't match a URL or a nested assignment as a value, since either may contain a candidate of its own.
_NO_URL = r"(?![\w+.-]++://)"
_QUOTED_CREDENTIAL = "|".join(
    rf"(?<={quote})(?<={_CREDENTIAL_NAME}{quote}){_NO_URL}(?:(?!-----BEGIN)[^{quote}\\\r\n]|\\.){{6,}}+(?={quote})"
    for quote in "\"'"
)
_QUOTED_VALUE = (
    rf"""(?<=["'])(?<=[=:]>?[ \t]{{0,32}}\\?.){_NO_URL}(?:[^\s"'\\]|\\[^\s"']){{6,}}+"""
)
_BARE_VALUE = (
    rf"""{_AFTER_ASSIGNMENT}(?![\w+.-]++(?::|=[^=\s]| =))[^\s"'=:>/\\,;&]"""
    r"""(?:[^\s"',;&]|[,;&](?![\w .-]{1,32}[=:]|[\s"']|$)){5,}+"""
)
_TOKEN = (
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{16})(?=[A-Za-z+/-]*+[0-9_]|[A-Z+/-]*+[a-z][a-z+/-]*+[A-Z]|A[KS]IA)"
    r"[A-Za-z0-9+/_-]++(?:\.[A-Za-z0-9_-]{10,}+){0,2}+(?:==?(?![^\s\"',;]))?"
)
# Only a private key can start mid-word, so checking the word boundary first lets the regex skip most positions.
_VALUE = "|".join([_URL_PASSWORD, _QUOTED_CREDENTIAL, _QUOTED_VALUE, _BARE_VALUE])
_CANDIDATE = rf"{_PRIVATE_KEY}|(?<![A-Za-z0-9])(?:{_VALUE}|{_TOKEN})"

# Feature patterns for the candidate value, its context and the document path.
_ISSUER_PREFIX = r"^(?:A[KS]IA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k[_-]|eyJ|-----BEGIN)"
_TEMPLATE = r"^[<{\[]|^[$%][{(]?[A-Z_]++\W*$|^[\w.]++[(\[](?:$|.*[)\]]\W?$)|^(?!-----).*([^-])\1{4}"
_EMAIL_ADDRESS = r"^[\w.+-]++@[\w-]++(?:\.[\w-]++)++\W?$"
_SECRET_WORDS = (
    "passw|passphrase|(?<![a-z])pass(?![a-z])|pwd|secret|token|key|key_base|auth|bearer|credential"
    r"|authorization\W+basic"
)
_HARMLESS_WORDS = r"commit|sha\d*|md5|checksum|digest|hash|uuid|(?<![a-z])id(?![a-z])|version|etag|integrity|revision"
_SAMPLE_WORDS = "example|sample|dummy|fake|placeholder"
_SAMPLE_PATH = r"test|example|sample|fixture|docs?/|\.md$|\.lock$"
_SETTINGS_PATH = r"\.env|config|settings|secret|credential|deploy|\.ya?ml$"


@dataclass(frozen=True)
class SecretForest:
    """Decision trees compiled to SQL over an array named ``features``, with the dictionary used in training."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]

    def votes(self, features: str) -> str:
        """Build SQL for the fraction of trees that classify a candidate with these features as a secret."""
        return _let(
            "features", features, f"({' + '.join(self.trees)}) / {len(self.trees)}D"
        )


def train_forest(
    findings: DataFrame,
    num_trees: int = 24,
    max_depth: int = 9,
    max_findings: int = MAX_FINDINGS,
    dictionary: Sequence[str] = DICTIONARY,
) -> SecretForest:
    """Train on at most ``max_findings`` rows of (``value``, ``before``, ``after``, ``path``, ``is_secret``).

    These are the ``find_secrets`` output columns plus an analyst's label. Rows without a value or label are dropped,
    and other nulls become empty strings. With no training rows, the forest classifies every candidate as a secret.
    """
    examples = build_training_examples(findings, max_findings, dictionary)
    if examples.isEmpty():
        return SecretForest(("1",), tuple(dictionary))
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.4", seed=7
    )
    return compile_forest(
        classifier.fit(examples.withColumn("features", array_to_vector("features"))),
        dictionary,
    )


def build_training_examples(
    findings: DataFrame, max_findings: int, dictionary: Sequence[str] = DICTIONARY
) -> DataFrame:
    """Sample labelled findings and materialize them as (``features``, ``label``) rows."""
    columns = ["value", "before", "after", "path"]
    labelled = (
        findings.select(*columns, "is_secret")
        .filter("value <> '' AND is_secret IS NOT NULL")
        .fillna("")
    )
    sample = labelled.orderBy(F.xxhash64(*columns), "is_secret").limit(max_findings)
    return store(
        sample.selectExpr(
            f"{_features_sql(*columns, dictionary)} AS features",
            "double(is_secret) AS label",
        )
    )


def compile_forest(
    model: RandomForestClassificationModel, dictionary: Sequence[str] = DICTIONARY
) -> SecretForest:
    """Compile an MLlib random forest, fitted on the output of ``build_training_examples``, to SQL."""
    tree_dumps = (tree.toDebugString.splitlines()[1:] for tree in model.trees)
    return SecretForest(
        tuple(_tree_sql(iter(lines)) for lines in tree_dumps), tuple(dictionary)
    )


def find_secrets(
    docs: DataFrame,
    forest: SecretForest,
    min_score: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    path_column: str | None = None,
) -> DataFrame:
    """Return one row per candidate that scores at least ``min_score``.

    Each row has ``doc_id``, ``start`` and ``end`` in code points, ``score``, and the model inputs: ``value``, the
    ``before`` and ``after`` context, and ``path``. Set ``min_score`` to 0 to list all candidates for labelling.

    Null and empty texts yield no findings, null paths become empty strings, null IDs are preserved, and duplicate
    input rows are deduplicated. Long texts are not truncated.
    """
    doc_id = F.col(id_column).alias("doc_id")
    text = F.col(text_column).alias("text")
    keyed = docs.select(
        doc_id,
        text,
        F.expr(_path_sql(path_column)).alias("path"),
        *document_key(doc_id, text),
    )
    segments = keyed.select(
        "doc_id",
        *KEY,
        "path",
        F.posexplode(F.expr(_segments_sql("text", "path", forest))),
    )
    segments = segments.filter("col.value <> ''").selectExpr(
        "* EXCEPT (col)",
        "col.* EXCEPT (gap)",
        "length(col.gap) + length(col.value) AS chars",
    )
    end = F.sum("chars").over(Window.partitionBy(*KEY, "path").orderBy("pos"))
    with_offsets = (
        segments.distinct()
        .withColumn("end", end)
        .withColumn("start", F.col("end") - F.length("value"))
    )
    columns = ["doc_id", "start", "end", "score", "value", "before", "after", "path"]
    return with_offsets.filter(F.col("score") >= min_score).select(columns)


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    min_score: float = 0.5,
    marker: str = "<SECRET>",
    text_column: str = "text",
    path_column: str | None = None,
) -> DataFrame:
    """Replace each secret that ``find_secrets`` detects with ``marker``. Other data and null texts are unchanged."""
    segments = _segments_sql(_name(text_column), _path_sql(path_column), forest)
    redact = f"piece -> concat(piece.gap, if(piece.score >= {float(min_score)}D, {sql_literal(marker)}, piece.value))"
    return docs.withColumn(
        text_column, F.expr(f"array_join(transform({segments}, {redact}), '')")
    )


def sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def _name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _path_sql(column: str | None) -> str:
    return f"coalesce({_name(column)}, '')" if column else "''"


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``value`` to ``name`` within ``body``, so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _segments_sql(text: str, path: str, forest: SecretForest) -> str:
    """Build SQL that splits a text into segments of unmatched text (``gap``) followed by a scored candidate.

    The last segment has no candidate.
    """
    pattern = sql_literal(_CANDIDATE)
    gaps = (
        f"if(size(source.found) = 0, array(source.text), split(source.text, {pattern}))"
    )
    segment = (
        f"struct(gap AS gap, coalesce(get(source.found, i), '') AS value, right(gap, {CONTEXT_CHARS}) AS before, "
        f"left(get(gaps, i + 1), {CONTEXT_CHARS}) AS after)"
    )
    features = _features_sql(
        "piece.value", "piece.before", "piece.after", "source.path", forest.dictionary
    )
    fields = ", ".join(
        f"piece.{field} AS {field}" for field in ("gap", "value", "before", "after")
    )
    add_score = f"piece -> struct({fields}, if(piece.value = '', NULL, {forest.votes(features)}) AS score)"
    segments = _let(
        "gaps", gaps, f"transform(transform(gaps, (gap, i) -> {segment}), {add_score})"
    )
    source = f"struct({text} AS text, {path} AS path, regexp_extract_all({text}, {pattern}, 0) AS found)"
    return _let("source", source, segments)


def _features_sql(
    value: str, before: str, after: str, path: str, dictionary: Sequence[str]
) -> str:
    """Build SQL for a candidate's feature array."""

    def match_ratio(pattern: str) -> str:
        return f"1 - length(regexp_replace({value}, {sql_literal(pattern)}, '')) / length({value})"

    def match_flag(text: str, pattern: str) -> str:
        return f"double({text} RLIKE {sql_literal(pattern)})"

    words = "|".join(map(re.escape, sorted(dictionary, key=len, reverse=True)))
    keyword_suffix = r"[a-z_]{0,4}(?:\W+(?:is|was))?\W*$"
    features = [
        f"length({value})",
        f"regexp_count({value}, '[A-Z]?[a-z]+|[A-Z]+|[0-9]+|.') / length({value})",
        *map(
            match_ratio,
            (
                "[0-9]",
                "[A-Z]",
                "[0-9a-fA-F]",
                "[^A-Za-z0-9]",
                "[-_/.]",
                " ",
                f"(?i){words}",
            ),
        ),
        match_flag(value, _ISSUER_PREFIX),
        match_flag(value, _TEMPLATE),
        match_flag(value, _EMAIL_ADDRESS),
        match_flag(before, f"(?i)(?:{_SECRET_WORDS}){keyword_suffix}"),
        match_flag(before, f"(?i)(?:{_HARMLESS_WORDS}){keyword_suffix}"),
        match_flag(before, f"(?i){_SAMPLE_WORDS}"),
        match_flag(before, r"[=:]\W*$"),
        match_flag(after, "^@"),
        match_flag(path, f"(?i){_SAMPLE_PATH}"),
        match_flag(path, f"(?i){_SETTINGS_PATH}"),
    ]
    return f"array({', '.join(features)})"


def _tree_sql(lines: Iterator[str]) -> str:
    """Convert the lines of an MLlib tree's debug string to nested SQL conditionals."""
    line = next(lines).strip()
    if not (split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)):
        return str(round(float(line.removeprefix("Predict:"))))
    left = _tree_sql(lines)
    _ = next(lines)
    right = _tree_sql(lines)
    return f"if(features[{split[1]}] <= {split[2]}D, {left}, {right})"
