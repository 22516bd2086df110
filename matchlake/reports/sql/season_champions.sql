WITH ranked AS {{season_standings}}
SELECT league_code, competition, season, a.team AS champion, a.points, b.team AS runner_up,
       a.points - b.points AS margin,
       row_number() OVER (PARTITION BY league_code, competition, a.team ORDER BY season)
           AS titles_so_far
FROM (SELECT * FROM ranked WHERE rank = 1) AS a
LEFT JOIN (SELECT * FROM ranked WHERE rank = 2) AS b USING (league_code, competition, season)
