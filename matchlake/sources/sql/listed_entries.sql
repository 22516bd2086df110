-- One row per element of the input's list of entries.
SELECT * EXCLUDE (entries), len(entries) AS n_entries, unnest(entries) AS entry,
       (generate_subscripts(entries, 1) - 1)::INTEGER AS entry_no
FROM {{input}}
