"""Replace PII in text with keyed, format-preserving pseudonyms.

Each value is validated, encoded as a number and passed through a Feistel permutation. Equal values map to the same
pseudonym across documents regardless of punctuation, distinct values never collide, and no lookup table is stored. This
runs as a single projection of built-in Spark functions, with no shuffle and no Python on the executors.

The secret's digest appears in the query plan, so protect plans and event logs like the secret itself. Pseudonyms hide
values but not their format or frequency, and anyone with the secret can reverse them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from ridelake.llm.corpus import with_struct_fields
from ridelake.llm.feistel import let, permute
from ridelake.llm.personal_formats import PII_FORMATS, PiiFormat

_PII_PATTERN = f"(?<![0-9A-Za-z])(?:{'|'.join(fmt.pattern for fmt in PII_FORMATS)})"
# Every PII format contains one of these characters, while most prose does not and can be skipped.
_PII_PREFILTER_PATTERN = "[0-9@]"
_FINDINGS_SQL_TYPE = "array<struct<kind: string, pseudonym: string>>"


def pseudonymise(docs: DataFrame, secret: str) -> DataFrame:
    """Replace PII in ``text`` and add a ``findings`` array of (``kind``, ``pseudonym``), ordered by position.

    Supported kinds are defined in ``personal_formats``. Matches that fail validation, such as 31 April or an IBAN with
    incorrect check digits, are left unchanged. Null and empty texts are unchanged and have no findings. Rows are
    processed independently, so duplicates get the same result and empty input produces empty output.
    """
    return with_struct_fields(docs, _replace_pii(col("text"), secret, inverse=False))


def depseudonymise(docs: DataFrame, secret: str) -> DataFrame:
    """Restore the original ``text``, given the same secret that was passed to ``pseudonymise``."""
    return docs.withColumn(
        "text", _replace_pii(col("text"), secret, inverse=True)["text"]
    )


def _replace_pii(text: Column, secret: str, inverse: bool) -> Column:
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = hashlib.sha256(secret.encode()).hexdigest()

    def replace_match(value: Column) -> Column:
        candidates = (
            when(
                value.rlike(f"^(?:{fmt.pattern})$"), _replace(value, fmt, key, inverse)
            )
            for fmt in PII_FORMATS
        )
        return coalesce(*candidates, _finding_struct(None, value))

    def build_result(findings: Column) -> Column:
        new_text = _interleave(split(text, _PII_PATTERN), findings["pseudonym"])
        valid_findings = F.filter(findings, lambda finding: finding["kind"].isNotNull())
        return struct(new_text.alias("text"), valid_findings.alias("findings"))

    matches = regexp_extract_all(text, lit(_PII_PATTERN), 0)
    unchanged = struct(
        text.alias("text"), array().cast(_FINDINGS_SQL_TYPE).alias("findings")
    )
    return when(
        text.rlike(_PII_PREFILTER_PATTERN),
        let(transform(matches, replace_match), build_result),
    ).otherwise(unchanged)


def _replace(value: Column, fmt: PiiFormat, key: str, inverse: bool) -> Column:
    """Return the finding for a value matching ``fmt.pattern``, or null if it fails validation."""

    def build_finding(fields: Column) -> Column:
        permuted = permute(
            fmt.digits(fields), fmt.radices(fields), lit(f"{key}|{fmt.kind}"), inverse
        )
        pseudonym = _interleave(
            split(value, fmt.field),
            let(permuted, lambda digits: fmt.rewritten(fields, digits)),
        )
        return when(fmt.is_valid(fields), _finding_struct(fmt.kind, pseudonym))

    return let(regexp_extract_all(value, lit(fmt.field), 0), build_finding)


def _finding_struct(kind: str | None, pseudonym: Column) -> Column:
    return struct(lit(kind).cast("string").alias("kind"), pseudonym.alias("pseudonym"))


def _interleave(segments: Column, values: Column) -> Column:
    return array_join(
        zip_with(
            segments, values, lambda segment, value: concat_ws("", segment, value)
        ),
        "",
    )
