"""Path rules of the flow: where a file lands and which table an object loads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakedock.functions.common import col

RESULT_EXPORT_OBJECT = "raw/result.parquet"
"""The object whose arrival starts an encode."""

ENCODED_OBJECT = "test_transformation/output2/encoded/encoded.parquet"
"""The encoder's output object, which loads into ``test_transformation.encoded``."""

ENCODED_TARGET = ("test_transformation", "encoded")


def base_name(path: str | Column) -> Column:
    """Text after the last '/', or the whole path when it has none."""
    return F.substring_index(col(path), "/", -1)


def clean_prefix(prefix: str | None) -> str:
    """A landing prefix without its leading and trailing slashes."""
    return (prefix or "").strip("/")


def landing_uri(path: str | Column, root: str, prefix: str | None = "raw") -> Column:
    """``<root>/<prefix>/<base name>``; an empty prefix is left out. No escaping or case change."""
    p = clean_prefix(prefix)
    parts = [F.lit(root)] + ([F.lit(p)] if p else []) + [base_name(path)]
    return F.concat_ws("/", *parts)


def landing_key(name: str | Column, prefix: str | None = "raw") -> Column:
    """Object key of a landed file relative to the landing root, such as ``raw/a.csv``."""
    p = clean_prefix(prefix)
    return F.concat(F.lit(p + "/"), base_name(name)) if p else base_name(name)


def dataset_for_object(object_id: str | Column, suffix: str | Column) -> Column:
    """The object path without its suffix, cut before the first '/'."""
    o = col(object_id)
    s = F.lit(suffix) if isinstance(suffix, str) else suffix
    return F.substring_index(o.substr(F.lit(1), F.length(o) - F.length(s)), "/", 1)


def table_for_object(object_id: str | Column, suffix: str | Column) -> Column:
    """The base name with every occurrence of the suffix removed."""
    s = F.lit(suffix) if isinstance(suffix, str) else suffix
    return F.replace(base_name(object_id), s, F.lit(""))


def published_name(table_name: str | Column) -> Column:
    """A table name usable in the catalog: characters other than ASCII letters, digits and '_' become '_'."""
    return F.regexp_replace(col(table_name), "[^A-Za-z0-9_]", "_")


def object_uri(bucket: str | Column, object_id: str | Column) -> Column:
    """``gs://<bucket>/<object>``; null when either part is null."""
    return F.concat(F.lit("gs://"), col(bucket), F.lit("/"), col(object_id))
