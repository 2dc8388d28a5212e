"""Parse WARC records and resolve "not modified" revisits to their original pages, using only built-in functions.

On a 304 response, a crawler stores a revisit record without a payload. The record refers to the latest
earlier full response for the same URL, provided that the validators match. That response's headers are
then updated as an HTTP cache would update them (RFC 9111, sections 3.2 and 4.3.4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    expr,
    get,
    greatest,
    instr,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_add,
    when,
)

from trade_lake import storage
from trade_lake.llm import frames
from trade_lake.operators.joins import salted_lookup_join
from trade_lake.operators.ranking import with_window_columns

RESOLVED = "resolved"
NO_ORIGINAL = "no_original"
MISMATCH = "validator_mismatch"
UNVERIFIED = "no_validator"

# Headers that a 304 must not update: hop-by-hop headers and those that describe the stored payload.
PROTECTED_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "transfer-encoding",
    "upgrade",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
)

_HEADER_TERMINATOR = "\r\n\r\n"
_URL_PARTS_PATTERN = r"^\s*<?([A-Za-z][A-Za-z0-9+.-]*://[^/?#>\s]*)([^?#>]*)\??([^#>]*)"
_TRACKING_PARAMETER_PATTERN = r"^(utm_\w+|gclid|fbclid)(=|$)"


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse the uncompressed WARC record in each row's binary `record` column.

    Returns record_id, warc_type, target_uri, warc_date, profile, payload_digest and truncated, plus the HTTP
    response's status, headers (ordered name/value pairs) and payload. Missing or unparseable fields are
    null, so a null or malformed record produces a row of nulls.
    """

    def extract_field(name: str, pattern: str = r"[^\r\n]*\S") -> Column:
        return nullif(
            regexp_extract("head", rf"\n(?i:{name}):[ \t]*({pattern})", 1), lit("")
        )

    # These string functions work on bytes, and neither read nor modify the payload after the second blank line.
    warc_header, all_headers = (
        substring_index(col("record").cast("string"), _HEADER_TERMINATOR, count)
        for count in (1, 2)
    )
    df = _block_filter_pushdown(raw_df.select("record")).select(
        "record",
        make_valid_utf8(warc_header).alias("head"),
        (octet_length(warc_header) + 5).alias("block_start"),
        (octet_length(all_headers) + 1).alias("http_end"),
    )
    declared_end = try_add(
        "block_start", extract_field("Content-Length", "[0-9]+").try_cast("int")
    )
    df = df.withColumn("block_end", least(declared_end, length("record") + 1))
    http_header = expr(
        "decode(substring(record, block_start, least(http_end, block_end) - block_start), 'ISO-8859-1')"
    )
    df = _block_filter_pushdown(df.withColumn("http", http_header))
    df = df.withColumn(
        "status", regexp_extract("http", r"^HTTP/\S+ +(\d{3})", 1).try_cast("int")
    )

    def parse_header(line: Column) -> Column:
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        return struct(substring_index(line, ":", 1).alias("name"), value.alias("value"))

    unfolded = regexp_replace("http", r"\r\n[ \t]+", " ")
    headers = transform(
        regexp_extract_all(unfolded, lit(r"\n([^:\r\n]+:[^\r\n]*)")), parse_header
    )
    return df.select(
        extract_field("WARC-Record-ID").alias("record_id"),
        extract_field("WARC-Type").alias("warc_type"),
        extract_field("WARC-Target-URI").alias("target_uri"),
        extract_field("WARC-Date").try_cast("timestamp").alias("warc_date"),
        extract_field("WARC-Profile").alias("profile"),
        extract_field("WARC-Payload-Digest").alias("payload_digest"),
        extract_field("WARC-Truncated").alias("truncated"),
        "status",
        when(isnotnull("status"), headers).alias("headers"),
        expr(
            "if(status IS NULL, NULL, substring(record, http_end + 4, block_end - http_end - 4)) AS payload"
        ),
    )


def _block_filter_pushdown(df: DataFrame) -> DataFrame:
    """Pass the rows through a no-op generator to block filter pushdown, which would repeat the parsing."""
    return df.selectExpr("inline(array(struct(*)))")


def canonicalise_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it is not an absolute URL.

    Scheme and host are lowercased, an empty path becomes `/`, and query parameters are sorted. The fragment,
    default port and tracking parameters are dropped.
    """
    origin, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    base_url = regexp_replace(lower(origin), r"^(http:.*):80$|^(https:.*):443$", "$1$2")
    params = F.filter(
        split(query, "&"),
        lambda param: ~param.rlike(f"^$|{_TRACKING_PARAMETER_PATTERN}"),
    )
    canonical = concat(
        base_url,
        greatest(path, lit("/")),
        lit("?"),
        array_join(sort_array(params), "&"),
    )
    return when(origin != "", regexp_replace(canonical, r"\?$", ""))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve each not-modified revisit in the output of `parse_records` to its original page, one row per revisit.

    Returns record_id, target_uri, warc_date, url (canonical), original_id, original_date, outcome, headers and
    payload. The original is the latest strictly earlier response for the URL that has status 200 and is not
    truncated; ties go to the greatest ID. The outcome is one of:

    - `resolved`: the ETags match or, if either is missing, the Last-Modified dates or payload digests do.
      Only this outcome has a payload, and merged headers instead of the revisit's own.
    - `validator_mismatch`: the validators or the digests differ. There is no fallback to an older response.
    - `no_validator`: the two records have no validator in common.
    - `no_original`: no such response exists, e.g. when the revisit's URL or date is null or unparseable.

    Records without an ID are ignored, and the rest are deduplicated by ID, keeping the greatest payload.
    Extra columns are ignored. Payloads are excluded from the as-of join and are shuffled once.
    """
    is_full = expr(
        "warc_type = 'response' AND status = 200 AND truncated IS NULL AND warc_date IS NOT NULL"
    )
    is_revisit = expr(
        "warc_type = 'revisit' AND (endswith(profile, '/server-not-modified') OR status = 304)"
    )
    full_flag = when(is_full, 1).when(is_revisit, 0).alias("full")
    captures = records.select(
        "record_id",
        "target_uri",
        "warc_date",
        "payload_digest",
        "headers",
        "payload",
        full_flag,
    )
    captures = frames.deduplicate_by_id(captures, "record_id", "payload")

    original_struct = struct("payload_digest", "headers", "payload").alias("original")
    originals = (
        captures.where("full = 1")
        .select(col("record_id").alias("original_id"), original_struct)
        .dropna()
    )
    joined = salted_lookup_join(
        _as_of_join_responses(captures),
        originals,
        ["original_id"],
        spread_by="record_id",
    )
    joined = joined.withColumn("outcome", _classify_outcome())
    is_resolved = col("outcome") == RESOLVED
    merged_headers = _merge_headers(col("original.headers"), col("headers"))
    return joined.select(
        *(
            "record_id",
            "target_uri",
            "warc_date",
            "url",
            "original_id",
            "original_date",
            "outcome",
        ),
        when(is_resolved, merged_headers).otherwise(col("headers")).alias("headers"),
        when(is_resolved, col("original.payload")).alias("payload"),
    )


def _as_of_join_responses(captures: DataFrame) -> DataFrame:
    """As-of join revisits to full responses, using a running count of each URL's full responses as the version key.

    The count is computed over equal-sized range partitions, so a skewed URL (say, a third of all captures) spans many tasks.
    """
    derived_cols = {
        "url": canonicalise_url("target_uri"),
        "headers": when(col("full") == 0, col("headers")),
    }
    with storage.scratch_folder(captures.sparkSession, "revisits") as scratch_dir:
        timeline = storage.store(
            captures.drop("payload").withColumns(derived_cols),
            f"{scratch_dir}/timeline",
        )
        timeline = timeline.where(
            "record_id IS NOT NULL AND (full = 0 OR full = 1 AND url IS NOT NULL)"
        )
        versioned = with_window_columns(
            timeline, ["warc_date", "full", "record_id"], ["url"], sums=["full"]
        )
        versioned = storage.store(
            versioned.selectExpr(*timeline.columns, "running_full AS version"),
            f"{scratch_dir}/counted",
        )
        originals = versioned.where("full = 1").selectExpr(
            "url", "version", "record_id AS original_id", "warc_date AS original_date"
        )
        revisits = salted_lookup_join(
            versioned.where("full = 0"),
            originals,
            ["url", "version"],
            spread_by="record_id",
        )
        return storage.store(revisits)


def _get_header_values(headers: Column | str, name: str) -> Column:
    return F.filter(headers, lambda header: lower(header["name"]) == name)["value"]


def _classify_outcome() -> Column:
    new_etag, old_etag = (
        get(_get_header_values(headers, "etag"), 0)
        for headers in ("headers", "original.headers")
    )
    new_date, old_date = (
        get(_get_header_values(headers, "last-modified"), 0)
        for headers in ("headers", "original.headers")
    )
    # A weak ETag in the 304 also validates its strong counterpart; a strong ETag requires an exact match.
    etags_match = (new_etag == old_etag) | (new_etag == concat(lit("W/"), old_etag))
    digests_match = col("payload_digest") == col("original.payload_digest")
    is_match = coalesce(etags_match, new_date == old_date, digests_match) & coalesce(
        digests_match, lit(True)
    )
    outcome = get(lit([MISMATCH, RESOLVED]), is_match.cast("int"))
    return when(isnull("original_id"), NO_ORIGINAL).otherwise(
        coalesce(outcome, lit(UNVERIFIED))
    )


def _merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Return the stored headers that the 304 does not override, followed by the headers it is allowed to update."""
    hop_by_hop = split(
        lower(array_join(_get_header_values(new_headers, "connection"), ",")),
        r"\s*,\s*",
    )

    def drop_headers(headers: Column, names: Column) -> Column:
        def apply_filter(excluded_names: Column) -> Column:
            return F.filter(
                headers,
                lambda header: ~array_contains(excluded_names, lower(header["name"])),
            )

        # Bind the names to a lambda variable so they are evaluated once rather than per header.
        return coalesce(transform(array(names), apply_filter)[0], array())

    updates = drop_headers(
        new_headers, concat(lit(list(PROTECTED_HEADERS)), hop_by_hop)
    )
    return concat(
        drop_headers(
            stored_headers, transform(updates, lambda header: lower(header["name"]))
        ),
        updates,
    )
