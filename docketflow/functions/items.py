"""Extract feed item fields and build documents from them.

The provider publishes no item schema, so all assumptions about field names are kept in this module.
By default, functions read the variant column ``item`` and the string column ``feed``.
"""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    regexp_replace,
    regexp_substr,
    struct,
    substring_index,
    to_json,
    transform,
    try_variant_get,
    when,
)

from docketflow.functions.columns import (
    ColumnOrName,
    as_column,
    case_when,
    is_non_empty,
    concat_matching_names,
    coalesce_zero,
)
from docketflow.functions.times import is_iso_seconds
from docketflow.functions.variants import (
    array_length,
    as_integer,
    as_string,
    is_object,
    get_field,
)
from docketflow.protocol import DISTRIBUTIONS, DOCUMENT_FIELDS, FEEDS, Feed


def in_feed(feed: Feed) -> Column:
    """Return whether the row belongs to ``feed``."""
    return col("feed") == feed.name


def value_by_feed(get_value: Callable[[Feed], Any]) -> Column:
    """Return the column or literal that ``get_value`` produces for the row's feed."""
    return case_when((in_feed(feed), get_value(feed)) for feed in FEEDS)


def item_id(item: ColumnOrName = "item") -> Column:
    """Extract the integer that identifies the item within its account and feed."""
    return as_integer(get_field(item, "Id"))


def extract_item_ids(value: ColumnOrName, path: Column | str = "$") -> Column:
    """Extract each :func:`item_id` from the JSON array at ``path`` without copying the items."""
    id_structs = try_variant_get(value, path, "array<struct<Id: variant>>")
    return transform(id_structs["Id"], lambda identifier: as_integer(identifier))


def item_key(identifier: ColumnOrName = "item_id") -> Column:
    """Build the POST idempotency key ``<feed>:<Id>``; null if the id is null."""
    return concat("feed", lit(":"), as_column(identifier).cast("string"))


def feed_from_key(key: ColumnOrName = "item_key") -> Column:
    """Extract the feed name from an :func:`item_key`."""
    return substring_index(key, ":", 1)


def id_from_key(key: ColumnOrName = "item_key") -> Column:
    """Extract the id from an :func:`item_key`; zero if the suffix is not an integer."""
    return coalesce_zero(substring_index(key, ":", -1).try_cast("bigint"))


def case_number(item: ColumnOrName = "item") -> Column:
    """Extract the raw court case number."""
    return as_string(extract_case_number_variant(item))


def extract_case_number_variant(item: ColumnOrName = "item") -> Column:
    """Extract the case number as a variant, regardless of its JSON type."""
    return get_field(item, "NumeroProcesso")


def case_digits(number: ColumnOrName) -> Column:
    """Normalize a case number to digits only; null unless it has exactly 20 digits."""
    return regexp_substr(regexp_replace(number, "[^0-9]+", ""), lit(r"\A[0-9]{20}\z"))


def folder_id(item: ColumnOrName = "item") -> Column:
    """Extract the case system folder id supplied by the provider."""
    return as_integer(get_field(item, "Pasta"))


def item_text(item: ColumnOrName = "item") -> Column:
    """Extract the text of the publication or distribution."""
    return as_string(get_field(item, "Texto"))


def item_date(item: ColumnOrName = "item") -> Column:
    """Extract the item's raw date string without validating its format."""
    return as_string(get_field(item, "Data"))


def extract_publication_fields(item: ColumnOrName = "item") -> dict[str, Column]:
    """Extract publication-specific fields. Page numbers may be integers or digit strings."""
    page = get_field(item, "Pagina")
    page_text = regexp_substr(as_string(page), lit(r"\A[0-9]{1,9}\z"))
    return {
        "gazette": as_string(get_field(item, "Diario")),
        "page_no": coalesce(as_integer(page), page_text.cast("bigint")),
    }


def extract_distribution_fields(item: ColumnOrName = "item") -> dict[str, Column]:
    """Extract distribution-specific fields."""
    return {
        "court": as_string(get_field(item, "Vara")),
        "party_count": array_length(item, "$.Partes"),
    }


def document(
    description: Any, active: Any, folder: Any, kind: Any, date: Any
) -> Column:
    """Build the case system's five-field document struct from columns or literals."""
    values = (description, active, folder, kind, date)
    return struct(
        *(lit(value).alias(name) for name, value in zip(DOCUMENT_FIELDS, values))
    )


def build_item_document(item: ColumnOrName = "item") -> Column:
    """Build the document struct for an item. Missing or malformed fields become null."""
    date = item_date(item)
    return document(
        description=item_text(item),
        active=True,
        folder=folder_id(item),
        kind=value_by_feed(lambda feed: feed.document_type),
        date=when(is_iso_seconds(date), date),
    )


def to_payload(fields: ColumnOrName) -> Column:
    """Serialize a struct to a JSON request payload, including null fields."""
    return to_json(fields, {"ignoreNullFields": "false"})


def item_validation_errors(item: ColumnOrName = "item") -> Column:
    """Return errors that prevent building a valid document or confirming the item; empty if none."""
    errors = concat_matching_names(
        {
            "bad_id": isnull(item_id(item)),
            "bad_folder": coalesce_zero(folder_id(item)) <= 0,
            "bad_date": ~is_iso_seconds(item_date(item)),
            "no_text": ~is_non_empty(item_text(item)),
            "no_case_number": in_feed(DISTRIBUTIONS) & ~is_non_empty(case_number(item)),
        }
    )
    return case_when(
        [(is_object(item), errors), (isnull(item), "unreadable")], "not_object"
    )
