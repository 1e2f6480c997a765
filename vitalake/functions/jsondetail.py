"""Validation of the visits' embedded JSON detail.

The detail is a JSON object with two optional string fields.  The result
keeps syntax errors and type errors apart without dropping the row:

* null or blank text: both fields null;
* an object whose two fields are each a string, null or absent: their values
  (the last repeated key wins; extra keys are ignored);
* an object where a field has another type: ``ERROR_VALIDATION`` in both;
* invalid JSON, trailing text, ``NaN`` or a non-object: ``ERROR_JSON`` in both.

The cell is parsed as the second-to-last element of a two-element array whose
last element is a marker string, so that trailing text after the object makes
the parse fail or changes the array's length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalake.functions.text import ustrip

ERROR_JSON = "ERROR_JSON"
ERROR_VALIDATION = "ERROR_VALIDATION"

_MARKER = "vitalake:end-of-detail"


def wrap_detail(raw: Column) -> Column:
    """Parse a raw detail cell, wrapped with the end marker, as a variant."""
    return F.try_parse_json(F.concat(F.lit("["), raw, F.lit(f',"{_MARKER}"]')))


def _kind(wrapped: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(wrapped, path, "variant"))


def detail_kinds(wrapped: Column) -> Column:
    """Variant types of the parts the rules look at, computed once per row."""
    return F.struct(
        _kind(wrapped, "$").alias("whole"),
        _kind(wrapped, "$[0]").alias("first"),
        (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_MARKER)).alias("marker"),
        _kind(wrapped, "$[2]").alias("third"),
        _kind(wrapped, "$[0].diagnostico").alias("diagnostico"),
        _kind(wrapped, "$[0].medico").alias("medico"),
    )


def _field_ok(kind: Column) -> Column:
    return kind.isNull() | kind.isin("STRING", "VOID")


def detail_status(raw: Column, kinds: Column) -> Column:
    """'empty', 'ok', ERROR_VALIDATION or ERROR_JSON for a raw detail cell.

    ``kinds`` is ``detail_kinds(wrap_detail(raw))``.  Requires
    ``spark.sql.variant.allowDuplicateKeys=true`` so the last repeated key wins.
    """
    well_formed = (
        kinds["whole"].startswith("ARRAY")
        & kinds["third"].isNull()
        & F.coalesce(kinds["marker"], F.lit(False))
        & F.coalesce(kinds["first"].startswith("OBJECT"), F.lit(False))
    )
    return (
        F.when(raw.isNull() | (ustrip(raw) == ""), F.lit("empty"))
        .when(~F.coalesce(well_formed, F.lit(False)), F.lit(ERROR_JSON))
        .when(_field_ok(kinds["diagnostico"]) & _field_ok(kinds["medico"]), F.lit("ok"))
        .otherwise(F.lit(ERROR_VALIDATION))
    )


def detail_field(wrapped: Column, status: Column, name: str) -> Column:
    """One flattened field: its value when valid, the error sentinel otherwise."""
    return (F.when(status == "ok", F.try_variant_get(wrapped, f"$[0].{name}", "string"))
            .when(status.isin(ERROR_JSON, ERROR_VALIDATION), status))
