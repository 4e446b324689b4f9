SELECT * EXCLUDE (kind) FROM example_search_pages WHERE kind = 'industry'
