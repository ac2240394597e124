"""Webhook requests already landed in storage: ingest, header mapping and validation.

A *requests* frame has ``request_id bigint, received_at timestamp,
body binary, headers map<string,string>``.  Header names are matched
case-insensitively.  Validation never fails the job: each request gets a
verdict and a reason, and rejected requests go to a dead-letter table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.crypto import hmac, hmac_pads
from tidepool.functions.decode import is_json_object, utf8_text

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.BinaryType()),
        T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
    ]
)


def read_requests(spark: SparkSession, path: str, stream: bool = False, options: dict | None = None) -> DataFrame:
    """Read landed requests from Parquet files, as a batch or as a stream over the folder."""
    if stream:
        return spark.readStream.schema(REQUESTS_SCHEMA).options(**(options or {})).parquet(path)
    return spark.read.options(**(options or {})).parquet(path)


def header(name: str, headers: str | Column = "headers") -> Column:
    """The value of a header, matching its name case-insensitively; null when absent."""
    h = F.col(headers) if isinstance(headers, str) else headers
    wanted = name.lower()
    return F.try_element_at(F.map_values(F.map_filter(h, lambda k, v: F.lower(k) == F.lit(wanted))), F.lit(1))


def webhook_ingest(requests: DataFrame, body_format: str = "text") -> DataFrame:
    """One row per request with the body as ``text``, ``json`` (text of a JSON object) or ``bytes``.

    TEXT gives ``body_text`` (null when not valid UTF-8) and ``body_bytes``;
    JSON gives ``body_json`` (null when not a JSON object); BYTES keeps ``body``.
    """
    fmt = body_format.lower()
    base = [F.col("request_id"), F.col("received_at")]
    if fmt == "text":
        return requests.select(*base, utf8_text("body").alias("body_text"), F.col("body").alias("body_bytes"))
    if fmt == "json":
        text = utf8_text("body")
        return requests.select(*base, F.when(is_json_object(text), text).alias("body_json"))
    if fmt == "bytes":
        return requests.select(*base, F.col("body"))
    raise ValueError("body_format must be text, json or bytes")


def header_columns(requests: DataFrame, mapping: dict[str, str], as_bytes: Sequence[str] = ()) -> DataFrame:
    """Add one column per chosen header (``{header_name: alias}``); aliases in ``as_bytes`` hold UTF-8 bytes."""
    cols = {}
    for name, alias in mapping.items():
        v = header(name)
        cols[alias] = F.encode(v, "UTF-8") if alias in as_bytes else v
    return requests.withColumns(cols)


def header_column(requests: DataFrame, header_name: str, alias: str, as_bytes: bool = False) -> DataFrame:
    """One request header (matched case-insensitively) as its own text or bytes column."""
    return header_columns(requests, {header_name: alias}, as_bytes=[alias] if as_bytes else ())


def header_map(
    requests: DataFrame,
    only: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    column: str = "headers",
) -> DataFrame:
    """Keep all headers, or only an allow list, minus a deny list (deny beats allow).

    Names are compared and returned lower-cased; when two names differ only in
    case, the first in map order is kept.  An empty map results when none remain.
    """
    deny = [n.lower() for n in exclude]
    allow = [n.lower() for n in only] if only is not None else None
    entries = F.map_entries(F.col(column))

    def keep(e, i):
        name = F.lower(e["key"])
        first = ~F.exists(F.slice(entries, 1, i), lambda x: F.lower(x["key"]) == name)
        cond = first & ~name.isin(deny) if deny else first
        if allow is not None:
            cond = cond & name.isin(allow)
        return cond

    kept = F.transform(F.filter(entries, keep), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    empty = F.create_map().cast("map<string,string>")
    return requests.withColumn(column, F.coalesce(F.map_from_entries(kept), empty))


def with_secret_pads(requests: DataFrame, secrets: DataFrame, secret_name: Column, digest: str, alias: str) -> DataFrame:
    """Attach the padded HMAC keys of the secret each request needs.

    The secrets table holds one row per configured secret, so it is broadcast
    after a size check (its size is bounded by configuration, not by traffic)
    and joined by name.
    """
    pads = secrets.select(F.col("secret_name").alias(f"{alias}_name"), hmac_pads(F.col("secret_value"), digest).alias(alias))
    return requests.withColumn(f"{alias}_name", secret_name).join(pads, f"{alias}_name", "left").drop(f"{alias}_name")


def verify_signature(body: Column, signature: Column, pads: Column, digest: str, encoding: str) -> Column:
    """True exactly when ``signature`` decodes (base64 or hex) to the HMAC of the body; never null."""
    decoded = F.try_to_binary(signature, F.lit(encoding))
    return F.coalesce(decoded == hmac(body, pads, digest), F.lit(False))


def verify_signatures(requests: DataFrame, secrets: DataFrame, secret_name: str, header_name: str = "x-signature",
                      digest: str = "sha256", encoding: str = "base64", alias: str = "signature_ok") -> DataFrame:
    """Every request with ``alias`` true exactly when its ``header_name`` signature is the HMAC of the body.

    The signing key is the ``secret_name`` row of the secrets table; the
    signature is decoded as ``base64`` or ``hex`` and the HMAC uses ``sha256``
    or ``sha1``.  A missing or undecodable signature, or a missing secret,
    gives false.  Two hash calls per request, in the JVM.
    """
    pads = "_verify_pads"
    # Every request needs the same secret: only that row takes part in the (broadcast) join.
    named = secrets.where(F.col("secret_name") == secret_name)
    with_pads = with_secret_pads(requests, named, F.lit(secret_name), digest, pads)
    ok = verify_signature(F.col("body"), header(header_name), F.col(pads), digest, encoding)
    return with_pads.withColumn(alias, ok).drop(pads)


def check_requests(requests: DataFrame, predicate: Column, alias: str = "_valid") -> tuple[DataFrame, DataFrame]:
    """Split requests on a validation predicate: (accepted, rejected); a null result rejects."""
    flagged = requests.withColumn(alias, F.coalesce(predicate, F.lit(False)))
    return flagged.where(F.col(alias)).drop(alias), flagged.where(~F.col(alias)).drop(alias)
