"""Reference SQL (DuckDB dialect) stating what the topic jobs return."""

CHECKED_FRAMES = """
WITH f AS (
  SELECT *, hex(frame_value) AS hx, octet_length(frame_value) AS n FROM topic_frames
),
p AS (
  SELECT *,
         CASE WHEN n >= 5 THEN (('0x' || substr(hx, 3, 8))::UBIGINT)::BIGINT END AS uid,
         CASE WHEN n >= 5 THEN try(decode(unhex(substr(hx, 11)))) END AS body
  FROM f
),
q AS (
  SELECT *, CASE WHEN uid >= 2147483648 THEN uid - 4294967296 ELSE uid END AS sid,
         CASE WHEN json_valid(body) THEN body END AS env
  FROM p
),
c AS (
  SELECT q.*, r.schema_id AS known,
    CASE WHEN frame_value IS NULL THEN 'tombstone'
         WHEN n < 5 THEN 'short'
         WHEN substr(hx, 1, 2) <> '00' THEN 'bad_magic'
         WHEN r.schema_id IS NULL THEN 'unknown_schema'
         WHEN env IS NULL OR json_type(env) <> 'OBJECT' OR coalesce(json_type(env, '$.op'), '') <> 'VARCHAR'
              OR (env->>'$.op') NOT IN ('c', 'r', 'u', 'd') THEN 'bad_body' END AS reason
  FROM q LEFT JOIN registry_schemas r ON r.schema_id = q.sid AND r.subject = q.topic || '-value'
)
"""

QUARANTINE_BAD_FRAMES_SQL = CHECKED_FRAMES + "SELECT frame_offset, topic, reason FROM c WHERE reason IS NOT NULL"


def _order_image(side: str) -> str:
    g = f"env->>'$.{side}."
    return (f"TRY_CAST({g}id' AS BIGINT) AS id, TRY_CAST({g}timestamps' AS BIGINT) AS timestamps, "
            f"{g}orderInformationId' AS orderInformationId, {g}userId' AS userId, "
            f"TRY_CAST({g}categoryId' AS INTEGER) AS categoryId, TRY_CAST({g}productId' AS INTEGER) AS productId, "
            f"TRY_CAST({g}price' AS DECIMAL(10,2)) AS price, TRY_CAST({g}productCount' AS INTEGER) AS productCount, "
            f"TRY_CAST({g}priceSum' AS DECIMAL(10,2)) AS priceSum, {g}shipAddress' AS shipAddress, "
            f"{g}receiverAddress' AS receiverAddress, CASE WHEN sid >= 3 THEN {g}channel' END AS channel")


def _review_image(side: str) -> str:
    g = f"env->>'$.{side}."
    return (f"TRY_CAST({g}id' AS BIGINT) AS id, {g}userId' AS userId, TRY_CAST({g}productId' AS INTEGER) AS productId, "
            f"TRY_CAST({g}described' AS INTEGER) AS described, {g}comment' AS comment, "
            f"TRY_CAST({g}logisticsAttitude' AS INTEGER) AS logisticsAttitude, "
            f"TRY_CAST({g}serviceAttitude' AS INTEGER) AS serviceAttitude, {g}merchantId' AS merchantId, "
            f"{g}orderInformationId' AS orderInformationId")


def _decoded(topic: str, image) -> str:
    valid = f"FROM c WHERE reason IS NULL AND topic = '{topic}'"
    return CHECKED_FRAMES + f"""
SELECT {image('after')}, sid::INTEGER AS schema_id, '+I' AS _op, 2 * frame_offset AS _seq
{valid} AND env->>'$.op' IN ('c', 'r')
UNION ALL SELECT {image('before')}, sid::INTEGER, '-U', 2 * frame_offset {valid} AND env->>'$.op' = 'u'
UNION ALL SELECT {image('after')}, sid::INTEGER, '+U', 2 * frame_offset + 1 {valid} AND env->>'$.op' = 'u'
UNION ALL SELECT {image('before')}, sid::INTEGER, '-D', 2 * frame_offset {valid} AND env->>'$.op' = 'd'
"""


DECODE_ORDER_FRAMES_SQL = _decoded("shop.orders", _order_image)
DECODE_REVIEW_FRAMES_SQL = _decoded("shop.reviews", _review_image)

IMPORTED_DETAIL = """
WITH m AS (
  SELECT msg_offset, msg_value AS v FROM detail_topic
  WHERE json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
    AND coalesce(json_type(msg_value, '$.data'), '') = 'OBJECT'
    AND coalesce(json_type(msg_value, '$.op'), '') = 'VARCHAR'
    AND msg_value->>'$.op' IN ('+I', '-U', '+U', '-D')
),
d AS (
  SELECT TRY_CAST(v->>'$.data.id' AS BIGINT) AS id, v->>'$.data.userId' AS userId,
         TRY_CAST(v->>'$.data.described' AS INTEGER) AS described, v->>'$.data.evaluate' AS evaluate,
         TRY_CAST(v->>'$.data.logisticsAttitude' AS INTEGER) AS logisticsAttitude,
         TRY_CAST(v->>'$.data.serviceAttitude' AS INTEGER) AS serviceAttitude, v->>'$.data.merchantId' AS merchantId,
         TRY_CAST(v->>'$.data.timestamps' AS BIGINT) AS timestamps, v->>'$.data.orderInformationId' AS orderInformationId,
         TRY_CAST(v->>'$.data.categoryId' AS INTEGER) AS categoryId, TRY_CAST(v->>'$.data.productId' AS INTEGER) AS productId,
         TRY_CAST(v->>'$.data.price' AS DECIMAL(10,2)) AS price,
         TRY_CAST(v->>'$.data.productCount' AS INTEGER) AS productCount,
         TRY_CAST(v->>'$.data.priceSum' AS DECIMAL(10,2)) AS priceSum, v->>'$.data.shipAddress' AS shipAddress,
         v->>'$.data.receiverAddress' AS receiverAddress, v->>'$.op' AS _op, msg_offset AS _seq
  FROM m
)
"""

IMPORT_DETAIL_CHANGELOG_SQL = IMPORTED_DETAIL + "SELECT * FROM d"

CURRENT_DETAIL_ROWS_SQL = IMPORTED_DETAIL + """
SELECT id, userId, described, evaluate, logisticsAttitude, serviceAttitude, merchantId, timestamps,
       orderInformationId, categoryId, productId, price, productCount, priceSum, shipAddress, receiverAddress,
       sum(CASE WHEN _op IN ('+I', '+U') THEN 1 ELSE -1 END)::BIGINT AS net
FROM d GROUP BY ALL HAVING net <> 0
"""
