"""DuckDB SQL reference queries for the results of ``books`` with default arguments."""

BOOK_SLICE_SQL = """
SELECT book_id, title, author_id, n_pages, published_on
FROM books
WHERE publisher = 'O''Lumo Press' AND year(published_on) BETWEEN 2000 AND 2023 AND n_pages >= 50
"""

BOOK_CATALOG_REPORT = """
SELECT publisher, count(*) AS titles, count(DISTINCT author_id) AS authors,
       avg(n_pages) AS mean_pages, min(published_on) AS first_published,
       max(published_on) AS last_published
FROM books
GROUP BY publisher
HAVING titles >= 3
"""
