"""Dashboard pages for one league, computed from only that league's rows."""

import re

from pyspark.sql import DataFrame

from matchlake import filesystem
from matchlake.operators.selection import filter_by_league, filter_by_scope
from matchlake.reports import goals, leagues, standings
from matchlake.session import run_concurrently
from matchlake.sources.tables import store_report


def build_pages(
    matches: DataFrame,
    crests: DataFrame,
    league_names: DataFrame,
    league_code: str,
    output_folder: str,
) -> dict[str, DataFrame]:
    """Write the pages for a league, or 'All', to ``output_folder``/``league_code`` and return them.

    The pages are 'overview', 'weekly_goals', 'peak_week', 'summary' and 'standings'. A rerun
    overwrites only this league's pages.
    """
    if not re.fullmatch(r"[A-Za-z0-9]+", league_code):
        raise ValueError(f"{league_code!r} is not a league code")
    league_matches = filter_by_league(matches, league_code)

    def build_standings_page() -> DataFrame:
        page = standings.standings_page(league_matches, crests, league_code)
        page = page.withColumnRenamed("scope", "league_code")
        return leagues.with_league_name(page, league_names)

    page_builders = {
        "overview": lambda: filter_by_scope(
            leagues.overview_kpis(league_matches), league_code
        ),
        "weekly_goals": lambda: filter_by_scope(
            goals.weekly_goals(league_matches), league_code
        ),
        "peak_week": lambda: filter_by_scope(
            goals.peak_week(league_matches), league_code
        ),
        "summary": lambda: leagues.league_summary(league_matches, league_names),
        "standings": build_standings_page,
    }

    def write_page(name: str) -> DataFrame:
        return store_report(
            page_builders[name](), filesystem.join(output_folder, league_code), name
        )

    return dict(
        zip(
            page_builders,
            run_concurrently(matches.sparkSession, write_page, page_builders),
        )
    )
