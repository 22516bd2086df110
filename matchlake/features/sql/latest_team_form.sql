SELECT team, side, match_id, match_date,
       if(side = 'home', home_form, away_form) AS form,
       if(side = 'home', home_goals_avg, away_goals_avg) AS goals_avg,
       if(side = 'home', home_conceded_avg, away_conceded_avg) AS conceded_avg
FROM {{both_sides of complete_matches}}
QUALIFY finished_no = max(finished_no) OVER (PARTITION BY team, side)
