"""Ready-to-run jobs: each reads the service's tables under `root` and returns a DataFrame.

Every job takes (spark, root, **parameters). The plans they compose take and return
DataFrames, so the same logic runs over stored tables, streams or test rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ludoteca.plans import bronze as B
from ludoteca.plans import catalog as C
from ludoteca.plans import gold as G
from ludoteca.plans import rates as R
from ludoteca.plans import reports as P
from ludoteca.plans import usage as U
from ludoteca.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# --- usage --------------------------------------------------------------------------------

def silver_playtime(spark, root) -> DataFrame:
    """Typed usage rows from the bronze rows that loading every landed delivery gives."""
    return B.silver_playtime(B.bronze_from_landed(_t(spark, root, "library_snapshots")))


def playtime_deltas(spark, root) -> DataFrame:
    """Minutes gained or lost per account and game between consecutive captures holding it."""
    return U.playtime_deltas(_t(spark, root, "library_snapshots"))


def counter_resets(spark, root) -> DataFrame:
    """Captures where a game's cumulative minutes went down since the previous capture."""
    return U.counter_resets(_t(spark, root, "library_snapshots"))


def daily_game_hours(spark, root) -> DataFrame:
    """Per UTC day and game: players and minutes gained, from positive deltas."""
    return U.daily_game_hours(U.playtime_deltas(_t(spark, root, "library_snapshots")))


def account_backlog(spark, root) -> DataFrame:
    """Per account: games owned now, never played, played, and the backlog share."""
    return U.account_backlog(_t(spark, root, "library_snapshots"))


def platform_hours(spark, root) -> DataFrame:
    """Per game: owners and hours per platform over all current libraries."""
    return U.platform_hours(_t(spark, root, "library_snapshots"))


def top_games_by_hours(spark, root, k: int = 100) -> DataFrame:
    """The `k` games with the most hours over current libraries, ranked 1..k."""
    return U.top_games_by_hours(_t(spark, root, "library_snapshots"), k)


def idle_buckets(spark, root, as_of: dt.date = U.DEFAULT_AS_OF) -> DataFrame:
    """Per account, played games grouped by days since last play, with their hours."""
    return U.idle_buckets(_t(spark, root, "library_snapshots"), as_of)


def recent_play_leaders(spark, root) -> DataFrame:
    """Per game: players and minutes in the two weeks before each account's latest capture."""
    return U.recent_play_leaders(_t(spark, root, "library_snapshots"))


def new_acquisitions(spark, root) -> DataFrame:
    """Games first seen after an account's first capture, with the capture before it."""
    return U.new_acquisitions(_t(spark, root, "library_snapshots"))


def dropped_games(spark, root) -> DataFrame:
    """Games held by an earlier capture of an account but missing from its latest one."""
    return U.dropped_games(_t(spark, root, "library_snapshots"))


def early_engagement(spark, root) -> DataFrame:
    """Per game: acquisitions during the span and minutes played in the first `days` days."""
    return U.early_engagement(_t(spark, root, "library_snapshots"))


def account_activity_summary(spark, root) -> DataFrame:
    """Per account: captures, first and last capture, games now, hours gained, active days."""
    return U.account_activity_summary(_t(spark, root, "library_snapshots"))


def monthly_active_accounts(spark, root) -> DataFrame:
    """Per UTC month: accounts polled, accounts that gained playtime, and the active share."""
    return U.monthly_active_accounts(_t(spark, root, "library_snapshots"))


def account_top_game(spark, root) -> DataFrame:
    """Per account, the game with most minutes (ties: smaller id) and its share of the total."""
    return U.account_top_game(_t(spark, root, "library_snapshots"))


def country_game_hours(spark, root) -> DataFrame:
    """Owners, players and hours per (country, game) over the current libraries."""
    return U.country_game_hours(_t(spark, root, "library_snapshots"),
                                _t(spark, root, "accounts"))


def snapshot_quality_report(spark, root) -> DataFrame:
    """One validation row per delivery: rows, missing fields, repeated games and landing delay."""
    return U.snapshot_quality_report(_t(spark, root, "library_snapshots"))


def replayed_snapshots(spark, root) -> DataFrame:
    """Files delivered more than once, or holding a repeated row, and whether copies agree."""
    return U.replayed_snapshots(_t(spark, root, "library_snapshots"))


def late_snapshots(spark, root) -> DataFrame:
    """Deliveries that landed after a newer capture of the same account had landed."""
    return U.late_snapshots(_t(spark, root, "library_snapshots"))


# --- catalog ------------------------------------------------------------------------------

def current_catalog(spark, root) -> DataFrame:
    """One flat row per game from its latest successful document, without tag fan-out."""
    return C.current_catalog(_t(spark, root, "app_documents"))


def silver_details(spark, root) -> DataFrame:
    """Typed catalog rows: one per genre x category pair of each game's current document."""
    return C.silver_details(_t(spark, root, "app_documents"))


def hardware_requirements(spark, root, stop: str = "item") -> DataFrame:
    """OS, processor, memory, graphics and storage text of each current document."""
    return C.hardware_requirements(_t(spark, root, "app_documents"), stop)


def games_for_pc(spark, root, memory_gb: float = 8, storage_gb: float = 50) -> DataFrame:
    """Which catalog games run on a PC with this memory and free space."""
    return C.games_for_pc(_t(spark, root, "app_documents"), memory_gb, storage_gb)


def language_coverage(spark, root) -> DataFrame:
    """Per language: current games listing it, and those with full audio in it."""
    return C.language_coverage(_t(spark, root, "app_documents"))


def stringify_details(spark, root) -> DataFrame:
    """Every field of each current document as display text: '{a, b}', '[x, y]', 'null' inside."""
    return C.stringify_details(_t(spark, root, "app_documents"))


def catalog_history_scd2(spark, root) -> DataFrame:
    """Slowly changing history of name, free flag and price: one row per unchanged period."""
    return C.catalog_history_scd2(_t(spark, root, "app_documents"))


def price_history(spark, root) -> DataFrame:
    """First price state of each game and every later change, with the previous final price."""
    return C.price_history(_t(spark, root, "app_documents"))


def discount_episodes(spark, root) -> DataFrame:
    """Maximal runs of consecutive versions on discount, with the version that ended each."""
    return C.discount_episodes(_t(spark, root, "app_documents"))


def tag_label_conflicts(spark, root) -> DataFrame:
    """Labels used under several ids, and ids used with several labels, per tag kind."""
    return C.tag_label_conflicts(_t(spark, root, "app_documents"))


def price_parse_check(spark, root) -> DataFrame:
    """Price parsed from formatted text against the price in minor units, per current game."""
    return C.price_parse_check(_t(spark, root, "app_documents"))


def duplicate_document_versions(spark, root) -> DataFrame:
    """Per requested id: rows, versions, exact re-ingests, distinct contents, failures."""
    return C.duplicate_document_versions(_t(spark, root, "app_documents"))


def orphan_documents(spark, root) -> DataFrame:
    """Current documents of games that no capture has ever held."""
    return C.orphan_documents(_t(spark, root, "app_documents"),
                              _t(spark, root, "library_snapshots"))


def missing_documents(spark, root) -> DataFrame:
    """Owned games without a usable document, with owners and why ('failed', 'never_fetched')."""
    return C.missing_documents(_t(spark, root, "app_documents"),
                               U.current_library(_t(spark, root, "library_snapshots")))


# --- usage joined to catalog ----------------------------------------------------------------

def game_reach(spark, root) -> DataFrame:
    """Per owned game: owners, players, total hours and its current name."""
    return P.game_reach(_t(spark, root, "library_snapshots"), _t(spark, root, "app_documents"))


def release_year_hours(spark, root) -> DataFrame:
    """Hours and owned games per release year parsed from free-text release dates."""
    return P.release_year_hours(_t(spark, root, "library_snapshots"),
                                _t(spark, root, "app_documents"))


def publisher_hours(spark, root) -> DataFrame:
    """Per first-listed publisher: games owned, owners and hours."""
    return P.publisher_hours(_t(spark, root, "library_snapshots"),
                             _t(spark, root, "app_documents"))


def memory_requirement_hours(spark, root) -> DataFrame:
    """Hours and owners grouped by the minimum memory a game requires."""
    return P.memory_requirement_hours(_t(spark, root, "library_snapshots"),
                                      _t(spark, root, "app_documents"))


def genre_hours_total(spark, root) -> DataFrame:
    """Per genre label: owned games, owners and hours, each game once per label."""
    return P.genre_hours_total(_t(spark, root, "library_snapshots"),
                               _t(spark, root, "app_documents"))


def category_hours_total(spark, root) -> DataFrame:
    """Per category label (features such as co-op or controller support): owned games, owners
    and hours over all current libraries, each game once per label."""
    return P.category_hours_total(_t(spark, root, "library_snapshots"),
                                  _t(spark, root, "app_documents"))


def language_hours(spark, root) -> DataFrame:
    """Per supported language: owned games offering it, their owners and hours."""
    return P.language_hours(_t(spark, root, "library_snapshots"),
                            _t(spark, root, "app_documents"))


def monthly_genre_hours(spark, root) -> DataFrame:
    """Per UTC month and genre label: hours gained, players and games, from positive changes."""
    return P.monthly_genre_hours(_t(spark, root, "library_snapshots"),
                                 _t(spark, root, "app_documents"))


def approx_hours_quantiles_by_genre(spark, root) -> DataFrame:
    """Approximate p50, p90 and p99 of per-account hours per genre; n is exact."""
    return P.approx_hours_quantiles_by_genre(_t(spark, root, "library_snapshots"),
                                             _t(spark, root, "app_documents"))


def free_vs_paid_hours(spark, root) -> DataFrame:
    """Per account and class (free, paid, unknown): games and hours in its current library."""
    return P.free_vs_paid_hours(_t(spark, root, "library_snapshots"),
                                _t(spark, root, "app_documents"))


def library_value(spark, root, rate_day: dt.date = R.DEFAULT_RATE_DAY) -> DataFrame:
    """Per account: games, priced and free games, and the library's value in BRL."""
    return P.library_value(_t(spark, root, "library_snapshots"), _t(spark, root, "app_documents"),
                           _t(spark, root, "rate_quotes"), rate_day)


def price_per_hour(spark, root, rate_day: dt.date = R.DEFAULT_RATE_DAY) -> DataFrame:
    """Per priced game: BRL price over the average hours of the accounts that played it."""
    return P.price_per_hour(_t(spark, root, "library_snapshots"),
                            _t(spark, root, "app_documents"), _t(spark, root, "rate_quotes"),
                            rate_day)


def acquisition_spend(spark, root) -> DataFrame:
    """What each newly acquired game cost its account, beside the minutes played."""
    return P.acquisition_spend(_t(spark, root, "library_snapshots"),
                               _t(spark, root, "app_documents"), _t(spark, root, "rate_quotes"))


def genre_worth_buying(spark, root, rate_day: dt.date = R.DEFAULT_RATE_DAY) -> DataFrame:
    """Per genre label: paid copies, how many lie unplayed, their cost and the cost per hour."""
    return P.genre_worth_buying(_t(spark, root, "library_snapshots"),
                                _t(spark, root, "app_documents"), _t(spark, root, "rate_quotes"),
                                rate_day)


# --- rates --------------------------------------------------------------------------------

def daily_rates(spark, root) -> DataFrame:
    """The BRL rate of every quoted currency for every day of the span, with the 1.0 fallback
    marked."""
    return R.daily_rates(_t(spark, root, "rate_quotes"))


def rate_coverage(spark, root) -> DataFrame:
    """Per currency: quoted days, days with a usable quote, fallback days and retries."""
    return R.rate_coverage(_t(spark, root, "rate_quotes"))


def fetch_rates(spark, root, rate_day: dt.date = R.DEFAULT_RATE_DAY) -> DataFrame:
    """Rate table (Currency, Rate) for the currencies of owned games' current prices on one
    day, plus '-'; 1.0 where no usable quote."""
    currencies = P.owned_currencies(_t(spark, root, "library_snapshots"),
                                    _t(spark, root, "app_documents"))
    return R.fetch_rates(currencies, _t(spark, root, "rate_quotes"), rate_day)


# --- silver and gold ------------------------------------------------------------------------

def gold_bigtable(spark, root) -> DataFrame:
    """Usage rows joined to every catalog row of their game; games without one are kept."""
    return G.gold_bigtable(silver_playtime(spark, root), silver_details(spark, root))


def _owned_pairs(spark, root) -> DataFrame:
    return B.owned_pairs(_t(spark, root, "library_snapshots"))


def gold_dim(spark, root) -> DataFrame:
    """One descriptive row per owned game: name, type, publisher, age, site, description,
    languages, hardware."""
    return G.gold_dim_from_parts(_owned_pairs(spark, root), silver_details(spark, root))


def gold_playtime(spark, root, as_of: dt.date = G.DEFAULT_AS_OF) -> DataFrame:
    """Latest hours per played game of each account, idle days and share of account hours."""
    return G.gold_playtime(silver_playtime(spark, root), as_of)


def gold_genres(spark, root) -> DataFrame:
    """Per account and genre label: games, summed latest hours and the game ids, most hours
    first."""
    return G.tag_rollup_from_parts(_owned_pairs(spark, root), silver_details(spark, root),
                                   gold_playtime(spark, root), "id_genres",
                                   "description_genres", "genres")


def gold_categories(spark, root) -> DataFrame:
    """Per account and category label: games, summed latest hours and the game ids, most hours
    first."""
    return G.tag_rollup_from_parts(_owned_pairs(spark, root), silver_details(spark, root),
                                   gold_playtime(spark, root), "id_categories",
                                   "description_categories", "categories")


def gold_prices(spark, root, rate_day: dt.date = R.DEFAULT_RATE_DAY) -> DataFrame:
    """Price of each owned game in BRL at the day's rate, with the free flag reconciled to the
    price."""
    return G.gold_prices_from_parts(_owned_pairs(spark, root), silver_details(spark, root),
                                    fetch_rates(spark, root, rate_day))



# --- replies, landing zone, sketches --------------------------------------------------------

def unwrap_store_replies(spark, root) -> DataFrame:
    """One typed record per reply, or a quarantine reason: status, empty, malformed, shape."""
    from ludoteca.plans.replies import unwrap_store_replies as run
    return run(_t(spark, root, "store_replies"))


def appid_redirects(spark, root) -> DataFrame:
    """Each redirected id with its final id and the number of hops (NULL id on a loop)."""
    from ludoteca.plans.replies import appid_redirects as run
    return run(_t(spark, root, "app_documents"))


def landing_inventory(spark, root) -> DataFrame:
    """Files, bytes and newest/oldest modification per area and kind of the landing zone."""
    from ludoteca.plans.landing import landing_inventory as run
    return run(_t(spark, root, "landing_files"))


def latest_snapshot_rows(spark, root) -> DataFrame:
    """For each account, the distinct rows of its most recently modified snapshot file."""
    from ludoteca.plans.landing import latest_snapshot_rows as run
    return run(_t(spark, root, "landing_files"), _t(spark, root, "library_snapshots"))


def approx_owners_per_game(spark, root) -> DataFrame:
    """Estimated distinct accounts that ever held each game (HyperLogLog sketches, error ~rsd)."""
    return U.approx_owners_per_game(_t(spark, root, "library_snapshots"))


def approx_daily_players(spark, root) -> DataFrame:
    """Estimated distinct accounts with a positive playtime change per UTC day."""
    return U.approx_daily_players(_t(spark, root, "library_snapshots"))


def approx_top_owned_games(spark, root) -> DataFrame:
    """The `k` games most owned across current libraries, with their owner counts."""
    return U.approx_top_owned_games(_t(spark, root, "library_snapshots"))


def co_owned_games(spark, root, min_owners: int = 20) -> DataFrame:
    """Pairs of games held together in at least `min_owners` current libraries."""
    return U.co_owned_games(_t(spark, root, "library_snapshots"), min_owners)


def game_recommendations(spark, root, min_shared: int = 5) -> DataFrame:
    """For each account, the ten games it doesn't own that best fit its library."""
    return U.game_recommendations(_t(spark, root, "library_snapshots"), min_shared)


def html_to_text_pages(spark, root) -> DataFrame:
    """Plain text of every raw web page (text nodes, no markup, scripts, styles or comments)."""
    from pyspark.sql import functions as F
    from ludoteca.functions.html import html_to_text
    pages = _t(spark, root, "pages")
    return pages.select("page_id", html_to_text(F.col("html")).alias("text"))
