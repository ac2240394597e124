"""Jobs over landed webhook requests from three senders.

* payments sign the body with ``x-signature`` = base64 HMAC-SHA-256 under ``payments_signing``;
* repository hooks with ``x-signature`` = hex HMAC-SHA-1 under ``repo_signing``;
* contacts send ``authorization`` equal to the ``crm_token`` secret.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.times import utc_hour
from tidepool.functions.crypto import hmac, hmac_pads
from tidepool.functions.decode import is_json_object, json_field, json_variant, utf8_text
from tidepool.operators import sinks
from tidepool.session import table_path, written_copy
from tidepool.sources import webhooks as wh

# Sender (x-event-type) -> (credential header, secret name).
SENDERS = {
    "payment": ("x-signature", "payments_signing"),
    "repository": ("x-signature", "repo_signing"),
    "contact": ("authorization", "crm_token"),
}


def requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return wh.read_requests(spark, table_path(base_dir, "http_requests"))


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "webhook_secrets"))


def secret_material(secret_rows: DataFrame) -> DataFrame:
    """Per secret: its name, raw value and padded HMAC keys for SHA-256 and SHA-1."""
    v = F.col("secret_value")
    return secret_rows.select(
        F.col("secret_name").alias("_secret_name"),
        v.alias("_secret"),
        hmac_pads(v, "sha256").alias("_pads256"),
        hmac_pads(v, "sha1").alias("_pads1"),
    )


def verify_requests(reqs: DataFrame, secret_rows: DataFrame) -> DataFrame:
    """Every request with ``event_type``, ``has_credential``, ``credential_ok``, ``body_ok`` and ``reason``.

    ``reason`` is null for an accepted request, else the first failing check:
    unknown_sender, missing_credential, bad_credential, bad_body.  The secrets
    table (one row per configured secret) is broadcast after a size check and
    joined by name.
    """
    event = wh.header("x-event-type")
    secret_name = F.when(event == "payment", "payments_signing").when(
        event == "repository", "repo_signing").when(event == "contact", "crm_token")
    cred = F.when(event == "contact", wh.header("authorization")).when(secret_name.isNotNull(), wh.header("x-signature"))
    r = reqs.select("request_id", "received_at", "body", event.alias("event_type"),
                    secret_name.alias("_secret_name"), cred.alias("_cred"))
    r = r.join(secret_material(secret_rows), "_secret_name", "left")
    sig_ok = (
        F.when(F.col("event_type") == "payment",
               F.try_to_binary(F.col("_cred"), F.lit("base64")) == hmac(F.col("body"), F.col("_pads256"), "sha256"))
        .when(F.col("event_type") == "repository",
              F.try_to_binary(F.col("_cred"), F.lit("hex")) == hmac(F.col("body"), F.col("_pads1"), "sha1"))
        .when(F.col("event_type") == "contact", F.encode(F.col("_cred"), "UTF-8") == F.col("_secret"))
    )
    text = utf8_text("body")
    r = r.select(
        "request_id", "received_at", "body", "event_type",
        F.col("_cred").isNotNull().alias("has_credential"),
        F.coalesce(sig_ok, F.lit(False)).alias("credential_ok"),
        is_json_object(text).alias("body_ok"),
        text.alias("body_text"),
    )
    reason = (
        F.when(F.col("event_type").isNull() | ~F.col("event_type").isin(*SENDERS), "unknown_sender")
        .when(~F.col("has_credential"), "missing_credential")
        .when(~F.col("credential_ok"), "bad_credential")
        .when(~F.col("body_ok"), "bad_body")
    )
    return r.withColumn("reason", reason)


def accepted_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    v = verify_requests(requests(spark, base_dir), secrets(spark, base_dir))
    return v.where(F.col("reason").isNull())


def webhook_ingest_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per accepted request (valid credential, JSON-object body); retries count once."""
    a = accepted_requests(spark, base_dir)
    return written_copy(a.select("request_id", "received_at", "event_type", F.col("body_text").alias("body_json")).distinct(), "accepted_requests")


def webhook_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dead-letter table: each rejected request once, with the first failing check."""
    v = verify_requests(requests(spark, base_dir), secrets(spark, base_dir))
    return v.where(F.col("reason").isNotNull()).select("request_id", "received_at", "reason").distinct()


def _sender_checks(spark: SparkSession, base_dir: str, sender: str) -> DataFrame:
    v = verify_requests(requests(spark, base_dir), secrets(spark, base_dir))
    return v.where(F.col("event_type") == sender)


def _sender_requests(spark: SparkSession, base_dir: str, sender: str) -> DataFrame:
    return requests(spark, base_dir).where(wh.header("x-event-type") == sender)


def verify_payment_signatures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payment request: whether it carries a signature and whether it is a valid base64 HMAC-SHA-256."""
    v = wh.verify_signatures(_sender_requests(spark, base_dir, "payment"), secrets(spark, base_dir),
                             "payments_signing", "x-signature", "sha256", "base64", alias="valid")
    return v.select("request_id", wh.header("x-signature").isNotNull().alias("has_signature"), "valid").distinct()


def verify_repo_signatures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every repository hook: whether its hex HMAC-SHA-1 signature is valid (the key is longer than a block)."""
    v = wh.verify_signatures(_sender_requests(spark, base_dir, "repository"), secrets(spark, base_dir),
                             "repo_signing", "x-signature", "sha1", "hex", alias="valid")
    return v.select("request_id", "valid").distinct()


def verify_shared_token(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every contact request: whether its authorization header equals the shared token."""
    v = _sender_checks(spark, base_dir, "contact")
    return v.select("request_id", F.col("credential_ok").alias("valid")).distinct()


def webhook_header_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chosen headers as columns: timestamp, event type, request reference and signature bytes."""
    r = wh.header_columns(
        requests(spark, base_dir),
        {"timestamp": "ts", "x-event-type": "event_type", "x-request-id": "request_ref", "x-signature": "signature_bytes"},
        as_bytes=["signature_bytes"],
    )
    return r.select("request_id", "ts", "event_type", "request_ref", "signature_bytes").distinct()


def webhook_header_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """All headers except authorization and x-api-key, names lower-cased."""
    r = wh.header_map(requests(spark, base_dir), exclude=["authorization", "x-api-key"])
    return r.select("request_id", "headers").dropDuplicates(["request_id"])


def webhook_ingest_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request once, body as UTF-8 text (null when invalid) and as raw bytes."""
    return wh.webhook_ingest(requests(spark, base_dir), "text").distinct()


def sink_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's header map as a key-sorted list of message headers (values as bytes)."""
    r = requests(spark, base_dir).select("request_id", "headers").dropDuplicates(["request_id"])
    return sinks.sink_headers(r, "headers").select("request_id", "headers")


def webhook_events_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted requests per sender and UTC hour, with the summed payment amount."""
    a = webhook_ingest_json(spark, base_dir)
    amount = F.when(F.col("event_type") == "payment", json_field(json_variant("body_json"), "$.amount", "bigint"))
    return a.groupBy("event_type", utc_hour("received_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum(amount).alias("total_amount")
    )


def payment_totals_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verified payment amounts per customer and payment type."""
    a = webhook_ingest_json(spark, base_dir).where(F.col("event_type") == "payment")
    v = json_variant("body_json")
    return a.groupBy(
        json_field(v, "$.customer", "string").alias("customer"), json_field(v, "$.type", "string").alias("type")
    ).agg(F.count(F.lit(1)).alias("payments"), F.sum(json_field(v, "$.amount", "bigint")).alias("amount"))
