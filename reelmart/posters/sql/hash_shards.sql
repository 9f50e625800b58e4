SELECT short_id AS imdb_id, (('0x' || md5(short_id)[:8])::BIGINT % 5)::INT AS shard, count(*) AS fact_rows
FROM accepted
GROUP BY short_id
