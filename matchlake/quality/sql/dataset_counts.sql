SELECT coalesce(league_code, 'All') AS scope,
       count(*) AS n_rows,
       count(*) FILTER (status = 'FINISHED') AS n_finished,
       count(home_goals) AS with_score,
       count(*) - count(home_goals) AS without_score,
       count(DISTINCT league_code) AS n_leagues
FROM curated_matches
GROUP BY ROLLUP (league_code)
