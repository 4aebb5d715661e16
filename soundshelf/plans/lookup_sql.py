"""DuckDB reference queries for the lookup jobs."""

LOOKUP_REQUESTED_SONGS = """
SELECT DISTINCT request_id, song_id, id IS NOT NULL AS found, name, artists, popularity,
    cluster_shelf
FROM song_requests LEFT JOIN songs ON id = song_id WHERE song_id IS NOT NULL"""

BROWSE_BY_INITIAL = """
SELECT DISTINCT chr(unicode(name)) AS letter, id, name
FROM songs WHERE unicode(name) BETWEEN unicode('A') AND unicode('Z')"""

PICKED_SONGS = """
WITH picks AS (SELECT unnest(picks) AS pick FROM pick_lists)
SELECT * FROM (
    SELECT id, name, popularity,
        coalesce(id IN (SELECT pick.id FROM picks), false) AS by_id,
        coalesce(name IN (SELECT pick.name FROM picks), false) AS by_name
    FROM songs)
WHERE by_id OR by_name"""

SAMPLE_SONGS = """
SELECT * FROM (SELECT DISTINCT id, name, year, popularity, cluster_shelf FROM songs)
ORDER BY md5('42:' || id) LIMIT 10000"""

AMBIGUOUS_NAMES = """
SELECT name, count(DISTINCT id) AS n_songs, count(DISTINCT artists) AS n_artists,
    min(popularity) AS min_popularity, max(popularity) AS max_popularity,
    (SELECT count(DISTINCT request_id) FROM song_requests WHERE song_name = name) AS n_requests
FROM songs WHERE name IS NOT NULL GROUP BY name HAVING n_songs >= 2"""
