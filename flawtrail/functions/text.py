"""Column expressions for whitespace normalization, tokenization and strict JSON parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructType

# Unicode whitespace plus the four ASCII separator control characters. This character class requires the (?U) flag.
SPACE_CLASS = r"[\s\x1c-\x1f]"
SPACE_CHARACTERS = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
    "timeZone": "UTC",
}


def strip_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(SPACE_CHARACTERS))


def squeeze_space(text: Column) -> Column:
    """Collapse consecutive Unicode whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, f"(?U){SPACE_CLASS}+", " "))


def has_content(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return text.rlike(f"(?U)[^{SPACE_CLASS}]")


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words of two or more letters, in order; null input gives an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}{2,}"), 0
    )


def parse_strict_json(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``, returning null unless it is exactly one complete JSON value of that type.

    ``from_json`` alone ignores trailing content and returns partial results for malformed input. To detect both, the
    text is wrapped as the first value in a two-entry map. Valid input parses to exactly those two entries; trailing
    content adds an entry, hides the second (sentinel) entry or causes a syntax error.
    """
    envelope_schema = (
        StructType()
        .add("two entries", MapType(StringType(), data_type))
        .add("damaged", "string")
    )
    wrapped = F.concat(
        F.lit('{"two entries":{"body":'), text, F.lit(',"end of envelope":null}}')
    )

    def is_valid(value: Column) -> Column:
        return value["damaged"].isNull() & (
            F.map_keys(value["two entries"]) == F.lit(["body", "end of envelope"])
        )

    parsed = F.array(F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS))
    return F.get(F.filter(parsed, is_valid), 0)["two entries"]["body"]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so that downstream filters reuse it instead of recomputing it."""
    return F.explode(F.array(value))
