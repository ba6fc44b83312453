"""Names in the lake and URLs of the API, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagelake.config import API_BASE_URL, DATE_PATTERN, IMAGE_FOLDER, STORAGE_BASE_URL


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_folder(name: Column | str) -> Column:
    """Text before the first '/' of an object name."""
    return F.substring_index(_col(name), "/", 1)


def after_first_slash(name: Column | str) -> Column:
    """Text after the first '/'; empty when the name has none."""
    name = _col(name)
    pos = F.instr(name, "/")
    return F.when(pos > 0, F.substr(name, pos + 1)).otherwise(F.lit(""))


def date_text(name: Column | str, prefix: str | None = None) -> Column:
    """First YYYY-MM-DD in the name below the prefix (below the top folder when
    no prefix is given); NULL when there is none. Matching below the prefix keeps
    a date in a folder name above the entity from being taken."""
    name = _col(name)
    rest = F.substr(name, F.lit(len(prefix) + 1)) if prefix else after_first_slash(name)
    found = F.regexp_extract(rest, DATE_PATTERN, 0)
    return F.when(found != "", found)


def calendar_date(text: Column | str) -> Column:
    """The date a YYYY-MM-DD text names, or NULL when it is not a real date."""
    return F.try_to_date(_col(text), "yyyy-MM-dd")


def is_json_name(name: Column | str) -> Column:
    """Object names that end in '.json' (case-sensitive; '.json.tmp' does not)."""
    return _col(name).endswith(".json")


def snapshot_object_name(file_stem: Column | str, host_date: Column | str) -> Column:
    stem = _col(file_stem)
    return F.concat(stem, F.lit("/raw/"), stem, F.lit("_"), _col(host_date), F.lit(".json"))


def image_path(file_stem: Column | str, record_id: Column | str) -> Column:
    """Path of a record image below the lake root; NULL when the id is NULL."""
    return F.concat(_col(file_stem), F.lit(f"/{IMAGE_FOLDER}/"), _col(record_id).cast("string"), F.lit(".jpg"))


def page_url(resource: Column | str, page_no: Column | str) -> Column:
    return F.concat(F.lit(f"{API_BASE_URL}/"), _col(resource), F.lit("?page="), _col(page_no).cast("string"))


def image_url(resource: Column | str, record_id: Column | str) -> Column:
    """URL of a record image; a missing id is written as 'None', as the client sends it."""
    rid = F.coalesce(_col(record_id).cast("string"), F.lit("None"))
    return F.concat(F.lit(f"{API_BASE_URL}/"), _col(resource), F.lit("/"), rid, F.lit("/image"))


def percent_encode(segment: Column | str) -> Column:
    """RFC 3986 percent-encoding of one path segment, as UTF-8 bytes.

    Spark's url_encode is form encoding; it differs from path encoding only in
    space, '*' and '~', which are corrected here.
    """
    encoded = F.url_encode(_col(segment))
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def blob_url(file_stem: Column | str, record_id: Column | str) -> Column:
    """Public URL of a stored record image, each path segment encoded."""
    name = F.concat(_col(record_id).cast("string"), F.lit(".jpg"))
    return F.concat(
        F.lit(STORAGE_BASE_URL),
        percent_encode(file_stem),
        F.lit(f"/{IMAGE_FOLDER}/"),
        percent_encode(name),
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def zone_date_text(ts: Column | str, zone: str) -> Column:
    """YYYY-MM-DD of an instant as seen in a time zone."""
    return F.date_format(utc_date(F.from_utc_timestamp(_col(ts), zone)), "yyyy-MM-dd")
