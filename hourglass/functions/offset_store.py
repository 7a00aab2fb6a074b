"""Offset-store node paths and documents as Spark columns.

A consumer stores two positions per (client, topic, partition) as JSON
documents at node paths:

- fetched:   ``<base>/<client>/<topic>/partition-<n>``
- processed: ``<base>/<client>/<topic>/process/partition-<n>``

A document looks like
``{"consumer": {"id": ...}, "offset": ..., "partition": ..., "broker": {"host": ..., "port": ...}, "topic": ...}``
with keys in any order and any spacing.  Documents are parsed as VARIANT so
a JSON integer can be told apart from a string holding digits, a decimal, or
a missing key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FETCHED = "fetched"
PROCESSED = "processed"

_PROCESSED_PATH = r"^(.*)/([^/]*)/([^/]*)/process/partition-([0-9]+)$"
_FETCHED_PATH = r"^(.*)/([^/]*)/((?!process/)[^/]*)/partition-([0-9]+)$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_node_path(path: Column | str) -> Column:
    """Struct(base, client_id, topic, kind, partition, parsed) of a node path.

    One trailing '/' is removed first.  The last segment must be
    ``partition-<n>`` with ``n`` a non-negative integer that fits an INT; a
    ``process`` segment before it makes the node a processed one.  Paths that
    do not fit give ``parsed`` false and null elsewhere.
    """
    p = F.regexp_replace(_c(path), "/$", "")
    is_proc = p.rlike(_PROCESSED_PATH)
    is_fetch = p.rlike(_FETCHED_PATH)

    def part(i: int) -> Column:
        return F.when(is_proc, F.regexp_extract(p, _PROCESSED_PATH, i)).when(
            is_fetch, F.regexp_extract(p, _FETCHED_PATH, i))

    partition = F.when(is_proc | is_fetch, part(4).try_cast("int"))
    parsed = (is_proc | is_fetch) & partition.isNotNull()
    kind = F.when(is_proc, F.lit(PROCESSED)).when(is_fetch, F.lit(FETCHED))
    return F.struct(
        F.when(parsed, part(1)).alias("base"),
        F.when(parsed, part(2)).alias("client_id"),
        F.when(parsed, part(3)).alias("topic"),
        F.when(parsed, kind).alias("kind"),
        F.when(parsed, partition).alias("partition"),
        F.coalesce(parsed, F.lit(False)).alias("parsed"))


def node_path(base: Column | str, client_id: Column | str, topic: Column | str,
              kind: Column | str, partition: Column | str) -> Column:
    """The node path of a position of the given kind."""
    return F.concat(_c(base), F.lit("/"), _c(client_id), F.lit("/"), _c(topic),
                    F.when(_c(kind) == PROCESSED, F.lit("/process")).otherwise(F.lit("")),
                    F.lit("/partition-"), _c(partition).cast("string"))


def _json_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def json_object(doc: Column | str) -> Column:
    """The text as a VARIANT if it is a JSON object, else null."""
    v = F.try_parse_json(_c(doc))
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def typed_field(v: Column, path: str, json_type: str, spark_type: str) -> Column:
    """A field of a VARIANT if its JSON type is the given one, else null."""
    return F.when(_json_type(v, path) == json_type, F.try_variant_get(v, path, spark_type))


def parse_offset_doc(doc: Column | str) -> Column:
    """Struct of a document's fields, each null when missing or mistyped.

    Fields: is_object (the document parses as a JSON object), has_offset
    (an ``offset`` key is present), consumer_id, offset (a JSON integer
    only), partition, broker_host, broker_port, topic.
    """
    v = F.try_parse_json(_c(doc))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    obj = F.when(is_object, v)
    return F.struct(
        is_object.alias("is_object"),
        F.coalesce(_json_type(obj, "$.offset").isNotNull(), F.lit(False)).alias("has_offset"),
        typed_field(obj, "$.consumer.id", "STRING", "string").alias("consumer_id"),
        typed_field(obj, "$.offset", "BIGINT", "bigint").alias("offset"),
        typed_field(obj, "$.partition", "BIGINT", "int").alias("partition"),
        typed_field(obj, "$.broker.host", "STRING", "string").alias("broker_host"),
        typed_field(obj, "$.broker.port", "BIGINT", "int").alias("broker_port"),
        typed_field(obj, "$.topic", "STRING", "string").alias("topic"))


def offset_doc(client_id: Column | str, offset: Column | str, partition: Column | str,
               broker_host: Column | str, broker_port: Column | str,
               topic: Column | str) -> Column:
    """A UTF-8 JSON document for a position, nulls written explicitly."""
    return F.to_json(F.struct(
        F.struct(_c(client_id).alias("id")).alias("consumer"),
        _c(offset).cast("bigint").alias("offset"),
        _c(partition).cast("int").alias("partition"),
        F.struct(_c(broker_host).alias("host"), _c(broker_port).cast("int").alias("port"))
        .alias("broker"),
        _c(topic).alias("topic")), {"ignoreNullFields": "false"})
