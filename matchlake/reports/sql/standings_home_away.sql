SELECT * FROM {{scoped_standings}} WHERE side <> 'both'
