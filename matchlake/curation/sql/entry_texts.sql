-- The match fields of the input's JSON entries, as text.
SELECT *,
       entry ->> '$.id' AS match_id,
       entry ->> '$.utcDate' AS match_date,
       entry ->> '$.season.startDate' AS season,
       entry ->> '$.score.fullTime.home' AS home_goals,
       entry ->> '$.score.fullTime.away' AS away_goals,
       CASE json_type(entry, '$.competition.name') WHEN 'VARCHAR'
           THEN entry ->> '$.competition.name' END AS competition,
       CASE json_type(entry, '$.competition.code') WHEN 'VARCHAR'
           THEN entry ->> '$.competition.code' END AS competition_code,
       CASE json_type(entry, '$.homeTeam.name') WHEN 'VARCHAR'
           THEN entry ->> '$.homeTeam.name' END AS home_team,
       CASE json_type(entry, '$.awayTeam.name') WHEN 'VARCHAR'
           THEN entry ->> '$.awayTeam.name' END AS away_team,
       CASE json_type(entry, '$.status') WHEN 'VARCHAR'
           THEN entry ->> '$.status' END AS status,
       CASE json_type(entry, '$.referees[0].name') WHEN 'VARCHAR'
           THEN entry ->> '$.referees[0].name' END AS referee,
       CASE json_type(entry, '$.venue') WHEN 'VARCHAR'
           THEN entry ->> '$.venue' END AS venue
FROM {{listed_entries of input}}
