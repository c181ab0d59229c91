"""Column expressions used by the jobs; all are native Spark expressions (no Python UDF)."""

from scholarspark.functions.abstracts import (
    add_text_from_index,
    add_text_from_index_json,
    sorted_index_pairs,
)
from scholarspark.functions.dates import parse_date, parse_timestamp, year_of
from scholarspark.functions.ids import (
    derived_document_key,
    flag_to_bool,
    id_from_url,
    page_range,
    slice_id,
    with_prefix,
)
from scholarspark.functions.lists import (
    all_by_tag,
    empty_to_null,
    fill_null,
    first_by_tag,
    flatten_lists,
    join_nonempty,
    join_values,
    name_list,
    nth,
    numbered_items,
    pipe_wrap,
    position_of,
    sorted_by,
    values_by_tag,
)
from scholarspark.functions.text import (
    PROFILES,
    clean_text,
    fold_case,
    squeeze_space,
    strip_control_chars,
    trim_unicode,
    utf8_length,
)

__all__ = [
    "PROFILES",
    "add_text_from_index",
    "add_text_from_index_json",
    "all_by_tag",
    "clean_text",
    "derived_document_key",
    "empty_to_null",
    "fill_null",
    "first_by_tag",
    "flatten_lists",
    "flag_to_bool",
    "fold_case",
    "id_from_url",
    "join_nonempty",
    "join_values",
    "name_list",
    "nth",
    "numbered_items",
    "page_range",
    "parse_date",
    "parse_timestamp",
    "pipe_wrap",
    "position_of",
    "slice_id",
    "sorted_by",
    "sorted_index_pairs",
    "squeeze_space",
    "strip_control_chars",
    "trim_unicode",
    "utf8_length",
    "values_by_tag",
    "with_prefix",
    "year_of",
]
