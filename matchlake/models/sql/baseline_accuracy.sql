SELECT scope, n_matches AS n_finished, home_win_pct / 100 AS baseline FROM {{overview_kpis}}
