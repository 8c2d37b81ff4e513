"""URL and time helpers for captured HTTP traffic."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

API_MARKER = "/api/"
UTC_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def is_api_url(url: Column) -> Column:
    """The capture filter: ``/api/`` anywhere in the URL, case-sensitive."""
    return url.contains(API_MARKER)


def url_key(url: Column) -> Column:
    """Lower-case hex MD5 of the URL's UTF-8 bytes: the body store's key."""
    return F.md5(url)


def endpoint(url: Column) -> Column:
    """The URL up to, not including, the first ``?``."""
    return F.substring_index(url, "?", 1)


def endpoint_template(url: Column) -> Column:
    """The endpoint with ``{id}`` for each part between slashes that is only digits."""
    return F.regexp_replace(endpoint(url), "(?<![^/])[0-9]+(?![^/])", "{id}")


def resource(url: Column) -> Column:
    """The last segment of the URL's path, before any ``?`` or ``#``; empty if the path ends with a slash."""
    path = F.regexp_replace(F.regexp_extract(url, "^[^?#]*", 0), "^[A-Za-z][A-Za-z0-9+.-]*://[^/]*", "")
    return F.substring_index(path, "/", -1)


def utc_wall_clock(ts: Column) -> Column:
    """An instant as UTC wall-clock time, whatever the session time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts)


def utc_text(ts: Column) -> Column:
    """An instant as ``yyyy-MM-dd'T'HH:mm:ss.SSSSSS`` in UTC."""
    return F.date_format(utc_wall_clock(ts), UTC_TEXT_FORMAT)


def utc_day(ts: Column) -> Column:
    return F.to_date(utc_wall_clock(ts))
