SELECT *
FROM curated_matches
WHERE competition_code = 'PL'
  AND timezone('UTC', match_date)::DATE BETWEEN DATE '2024-08-10' AND DATE '2024-12-28'
