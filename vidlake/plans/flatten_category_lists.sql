-- One row per listed category item, with its place in the list and the document's country.
WITH e AS (
  SELECT source_key, unnest(items) AS u, unnest(generate_series(0, len(items) - 1)) AS pos
  FROM category_lists WHERE items IS NOT NULL AND len(items) > 0
)
SELECT source_key, CAST(pos AS INTEGER) AS pos,
       upper(NULLIF(regexp_extract(regexp_extract(source_key, '([^/]*)$', 1), '([A-Za-z]{2})', 1), '')) AS country,
       u.kind AS kind, u.etag AS etag, u.id AS id, u.snippet.channelId AS snippet_channelid,
       u.snippet.title AS snippet_title, u.snippet.assignable AS snippet_assignable
FROM e
