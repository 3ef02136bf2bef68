"""Synthetic training sentences for bootstrapping the PII model until real labelled data is available.

All names and numbers are randomly generated; none comes from a real person.
"""

import re
from random import Random
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flawtrail.llm.batches import map_slices
from flawtrail.llm.pii import SPAN_FIELDS
from flawtrail.llm.pii_spans import iban_remainder, luhn_remainder

# (PII kind or None for a hard negative, optional context prefixes, value templates). In a template, # is a digit, % a
# digit from 2 to 9, ^ a number up to 255, & a group of hex digits and ~ a word.
_TEMPLATES = [
    (
        "email",
        "mail|contact|write to",
        "~@~.com|~.~##@~.~.org|~é~@~.fr|~ [at] ~ [dot] com|~(at)~.net|~[at]~[dot]org",
    ),
    ("ip", "ip|host|server", "^.^.^.^|^.^.^.^|&:&:&:&:&:&:&:&|2001:&::&|fe80::&:&"),
    (
        "card",
        "card|visa|paid with",
        "4###############|%###############|4### #### #### ####|5###-####-####-####",
    ),
    ("card", "card|amex", "37## ###### #####|4############"),
    (
        "phone",
        "phone|call|tel.|fax:",
        "(%##) %##-####|%##-%##-####|%##.%##.####|+1 (###) %##-####|1-%##-%##-####",
    ),
    (
        "phone",
        "phone:|mobile|tel",
        "+%# ## #### ####|0%# #### ####|0% ## ## ## ##|+%###########|0%## #######",
    ),
    (
        "ssn",
        "SSN|social security number",
        "1##-%#-####|2##-%#-####|4##-%#-####|5##-%#-####",
    ),
    (
        "iban",
        "IBAN|account",
        "DE00 #### #### #### #### ##|GB00BANK##############|FR00#######################",
    ),
    (
        None,
        "order|invoice no.|id|ref|serial|#",
        "#######|#########|##########|############|###-#######|##-######-##",
    ),
    (
        None,
        "ticket|sku|build",
        "####-####|######-####|AB##############|XK## #### #### ####",
    ),
    (
        None,
        "number|card",
        "################|################|#### #### #### ####|##############",
    ),
    (None, "ISBN", "978-#-##-######-#|978##########|#-###-#####-#"),
    (
        None,
        "on|since|at",
        "20##-0#-1#|1#.0#.20##|19##-20##|20##-0#-2# 1#:##:##|19## 19## 20##|20##0#1#|1#:##:##",
    ),
    (None, "total|price|$|about", "%## ### ###|%.###.###|%####.##|#.########"),
    (None, "scores|sizes", "## ## ## ## ##|### ### ### ###|#.# #.# #.# #.#"),
    (None, "version|build", "#.##.###.####|#.#.%###.##|#.#.#.#.#|%##.%##.%##.9##"),
    (None, "see|install|follow", "~@2x.png|~@#.#.#|~ @~|~@~|~ @~.~|&:&:&|~::~"),
]
_LOOK_ALIKE_CARD_DIGITS = range(13, 20)


def generate_seed_examples(spark: SparkSession, count: int = 6000) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``spans`` for ``pii.train_span_model``. About half the values are PII."""

    def generate_batch(batch: pa.RecordBatch) -> list[tuple]:
        return [example(Random(seed)) for seed in batch["seed"].to_pylist()]

    seeds_df = spark.range(count).selectExpr("string(id) AS seed")
    return map_slices(
        seeds_df,
        generate_batch,
        f"text string, spans array<struct<{SPAN_FIELDS}>>",
        sized_by="seed",
    )


def example(rng: Random) -> tuple[str, list[tuple[str, int, int]]]:
    """Generate a sentence with one or two values, sometimes adjacent, and return it with its PII spans."""
    text, spans = "", []
    for index in range(rng.randint(1, 2)):
        kind, prefixes, templates = rng.choice(_TEMPLATES)
        if not index or rng.random() < 0.7:
            text += _fill_template("~ ~, ~ ~ ", rng) + rng.choice(
                ["", rng.choice(prefixes.split("|")) + " "]
            )
        value = _with_check_digits(
            kind, _fill_template(rng.choice(templates.split("|")), rng)
        )
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        text += value + rng.choice([" ", " ", " ", ". ", ", ", "\n"])
    return text + _fill_template("~ ~", rng), spans


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.randrange(10),
        "%": lambda: rng.randrange(2, 10),
        "^": lambda: rng.randrange(256),
        "&": lambda: f"{rng.getrandbits(rng.choice([8, 16, 16])):x}",
        "~": lambda: "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 8))),
    }
    return re.sub("[#%^&~]", lambda match: str(generators[match[0]]()), template)


def _with_check_digits(kind: str | None, value: str) -> str:
    """Set valid check digits on cards and IBANs, and an invalid one on card-length negative examples."""
    number = re.sub("[^0-9]", "", value)
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    if (
        kind == "card"
        or not kind
        and value[-1].isdigit()
        and len(number) in _LOOK_ALIKE_CARD_DIGITS
    ):
        return value[:-1] + str(
            ((kind is None) - luhn_remainder(number[:-1] + "0")) % 10
        )
    return value
