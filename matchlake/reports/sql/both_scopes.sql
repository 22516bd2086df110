-- Each row of the input under its league, and again under 'All'.
SELECT *, unnest([league_code, 'All']) AS scope FROM {{input}}
