"""Live feed operators over a message log ``(message_id, publish_time, value)``.

Per-message work is map-only: a payload is decoded, parsed once into a
variant array and exploded, so duplicates cost no shuffle.  Only the views
that are defined per *distinct* message id shuffle, and they do so on the
message id with a map-side partial aggregate first, which folds the copies of
a redelivered message before they cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadspeed.functions import payloads as P
from roadspeed.functions.text import with_once


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per message id with its delivery count.

    Copies of one id are identical, so any copy's time and payload serve.
    The aggregate runs partially on each input partition first, so a hot id
    with many copies collapses before the shuffle.
    """
    return (log.groupBy("message_id")
            .agg(F.first("publish_time").alias("publish_time"),
                 F.first("value").alias("value"),
                 F.count(F.lit(1)).alias("copies")))


def parsed_messages(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """Adds ``text`` (NULL for invalid UTF-8), ``items`` (NULL unless one strict
    JSON array) and ``message_ok``.

    Input with a ``text`` column and no ``value`` (landed snapshot files) is
    parsed as it is.
    """
    out = messages
    if "text" not in messages.columns:
        out = with_once(out, text=P.decode_utf8(F.col("value")))
    out = (with_once(out, items=P.strict_array(F.col("text")))
           .withColumn("message_ok", F.col("items").isNotNull()))
    return out if keep_value or "value" not in out.columns else out.drop("value")


def elements(messages: DataFrame, with_text: bool = False) -> DataFrame:
    """One row per array element of each accepted message, with ``pos``.

    With ``with_text`` the element's own JSON text (keys in original order)
    is kept in ``element``; the payload is then parsed a second time into
    element texts, so callers that need no text leave it off.
    """
    parsed = parsed_messages(messages).where(F.col("message_ok"))
    keep = [c for c in parsed.columns if c not in ("text", "items", "message_ok")]
    if with_text:
        zipped = F.arrays_zip(F.col("items").alias("v"),
                              P.element_texts(F.col("text")).alias("t"))
        out = parsed.select(*keep, F.posexplode(zipped).alias("pos", "z"))
        obj = P.is_object(F.col("z.v"))
        return out.select(*keep, "pos", F.col("z.v").alias("item"),
                          obj.alias("is_object"),
                          F.when(obj, F.col("z.t")).otherwise(F.to_json(F.col("z.v")))
                          .alias("element"))
    out = parsed.select(*keep, F.posexplode("items").alias("pos", "item"))
    return out.withColumn("is_object", P.is_object(F.col("item")))


def with_field_strings(items: DataFrame) -> DataFrame:
    """Adds ``s_<field>`` text columns, read once from each element variant."""
    strings = P.field_strings(F.col("item"))
    return with_once(items, **{"s_" + name: c for name, c in strings.items()})


def typed_items(messages: DataFrame, with_text: bool = False) -> DataFrame:
    """Elements with field texts and a ``record_ok`` flag."""
    items = with_field_strings(elements(messages, with_text=with_text))
    typed = P.typed_fields(P.string_columns())
    return with_once(items, record_ok=F.col("is_object") & P.all_fields_ok(typed))


def accepted_readings(messages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Main-table readings: one row per valid record of every message row.

    Repeated deliveries contribute again; nothing is de-duplicated.  ``extra``
    carries message columns (and ``pos``) alongside the seven main columns.
    """
    extra = extra or []
    typed = P.typed_fields(P.string_columns())
    return (typed_items(messages).where(F.col("record_ok"))
            .select(*[F.col(c) for c in extra], *P.main_row_of(typed)))


def record_rejects(messages: DataFrame) -> DataFrame:
    """Quarantine rows of the live feed: whole messages, non-objects, bad records.

    ``raw`` is the payload with invalid bytes replaced for a message, and the
    element's JSON text otherwise.
    """
    parsed = parsed_messages(messages, keep_value=True)
    whole = (parsed.where(~F.col("message_ok"))
             .select("message_id",
                     F.lit(None).cast("int").alias("pos"),
                     F.lit("message").alias("level"),
                     F.array().cast("array<string>").alias("bad_columns"),
                     P.decode_lossy(F.col("value")).alias("raw")))
    items = typed_items(messages.select("message_id", "value"), with_text=True)
    bad = items.where(~F.col("record_ok"))
    typed = P.typed_fields(P.string_columns())
    parts = bad.select(
        "message_id", F.col("pos").cast("int").alias("pos"),
        F.when(F.col("is_object"), F.lit("record")).otherwise(F.lit("element")).alias("level"),
        F.when(F.col("is_object"), P.bad_columns_of(typed))
        .otherwise(F.array().cast("array<string>")).alias("bad_columns"),
        F.col("element").alias("raw"))
    return whole.unionByName(parts)


def _count_where(items: Column, predicate) -> Column:
    return F.size(F.filter(items, predicate)).cast("bigint")


def message_audit(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """Per message row: whether it parsed, records loaded and elements rejected.

    Counted with higher-order functions over the parsed array, so no explode
    and no second shuffle is needed.
    """
    parsed = with_once(parsed_messages(messages, keep_value), good=_count_where(F.col("items"), P.record_ok))
    total = F.size(F.col("items")).cast("bigint")
    keep = [c for c in messages.columns if c != "text" and (keep_value or c != "value")]
    return parsed.select(
        *keep,
        F.col("message_ok"),
        F.when(F.col("message_ok"), F.col("good")).otherwise(F.lit(0).cast("bigint")).alias("loaded"),
        F.when(F.col("message_ok"), total - F.col("good")).otherwise(F.lit(1).cast("bigint")).alias("rejected"))
