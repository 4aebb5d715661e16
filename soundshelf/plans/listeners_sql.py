"""DuckDB reference queries for the listener behaviour jobs."""

SONGS_LISTED_TOGETHER = """
WITH members AS (
    SELECT DISTINCT list_id, id
    FROM (
        SELECT list_id, input_song_id AS id FROM pick_lists
        UNION ALL
        SELECT list_id, pick.id FROM (SELECT list_id, unnest(picks) AS pick FROM pick_lists))
    SEMI JOIN songs USING (id)),
counted AS (SELECT *, count(*) OVER (PARTITION BY id) AS n_lists FROM members),
pairs AS (
    SELECT s.id AS seed_id, c.id, count(*) AS n_together,
        n_together / sqrt(s.n_lists * c.n_lists) AS similarity
    FROM counted s JOIN counted c ON s.list_id = c.list_id AND s.id <> c.id
    GROUP BY s.id, c.id, s.n_lists, c.n_lists)
SELECT seed_id,
    (row_number() OVER (PARTITION BY seed_id ORDER BY round(similarity, 9) DESC, id))::INT AS rank,
    id, name, artists, n_together, similarity
FROM pairs JOIN (SELECT DISTINCT id, name, artists FROM songs) USING (id)
QUALIFY rank <= 5"""
