"""Property-level queries: sale versions, resales, comparables, zoning history, addresses and parcels."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.operators.addresses import (
    build_canonical_spellings,
    standardize_addresses,
)
from deedflow.operators.backfill import HAS_VALUE_CONDITIONS, backfill_attributes
from deedflow.operators.cleaning import conform_to_schema
from deedflow.operators.comparables import (
    compare_to_street_median,
    find_most_similar_sales,
)
from deedflow.operators.lineage import compare_across_lineage, union_land_sales
from deedflow.operators.parcels import split_parcels
from deedflow.operators.properties import (
    cluster_property_ids,
    index_last_prices,
    pair_resales,
    split_joint_dealings,
    build_zoning_periods,
)
from deedflow.operators.search import fill_missing, search_sales
from deedflow.operators.subdivisions import find_parcel_successors, validate_notices
from deedflow.operators.versions import get_latest_versions
from deedflow.queries.markets import PRICED_SALES_SQL
from deedflow.queries.presets import BUYER_SEARCH, RUN_DATE
from deedflow.scaling.ranges import MAX_RANGE_LENGTH
from deedflow.sources.storage import checkpoint_dataframe, materialize
from deedflow.sources.tables import read_table, read_table_repartitioned

DEDUPE_REPUBLISHED_SALES_SQL = """
    SELECT sale_id, count(*) OVER copies AS n_copies, * EXCLUDE (sale_id) FROM sale_history
    WINDOW copies AS (
        PARTITION BY property_id, unit_number, dealing_number,
            if(property_id IS NULL OR dealing_number IS NULL, row(
                property_name, house_number, street_name, locality, post_code, area, area_type, contract_date,
                settlement_date, purchase_price, zoning, nature_of_property, primary_purpose, strata_lot_number,
                legal_description), NULL)
    )
    QUALIFY sale_id = max(sale_id) OVER copies
"""


def dedupe_republished_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate republished sales, keeping the latest version so that each sale is counted once."""
    return conform_to_schema(
        get_latest_versions(read_table(spark, data_dir, "sale_history")),
        "sale_id",
        "n_copies",
    )


MULTI_PROPERTY_DEALINGS_SQL = """
    SELECT sale_id, dealing_number, count(*) OVER dealing AS n_dwellings,
        max(purchase_price) OVER dealing AS dealing_price,
        if(bool_and(coalesce(area > 0, false)) OVER dealing, 'area', 'equal') AS basis,
        dealing_price * if(basis = 'area', area / sum(area) OVER dealing, 1 / n_dwellings) AS allocated_price
    FROM (
        FROM sale_history WHERE property_id IS NOT NULL AND dealing_number IS NOT NULL
        QUALIFY sale_id = max(sale_id) OVER (PARTITION BY dealing_number, property_id, unit_number)
    )
    WINDOW dealing AS (PARTITION BY dealing_number) QUALIFY n_dwellings > 1
"""


def multi_property_dealings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate a multi-property dealing's price across its properties, since each row repeats the total price."""
    return split_joint_dealings(read_table(spark, data_dir, "sale_history"))


REPEAT_SALE_PAIRS_SQL = f"""
    SELECT sale_id, lag(sale_id) OVER dwelling AS previous_sale_id, property_id, unit_number, contract_date,
        (contract_date - lag(contract_date) OVER dwelling)::INT AS days_held,
        purchase_price / lag(purchase_price) OVER dwelling AS price_ratio,
        if(days_held >= 365, pow(price_ratio, 365.25 / days_held), NULL) AS annual_factor
    FROM (
        FROM ({PRICED_SALES_SQL}) WHERE property_id IS NOT NULL
        QUALIFY sale_id = max(sale_id) OVER (PARTITION BY property_id, unit_number, contract_date)
    )
    WINDOW dwelling AS (PARTITION BY property_id, unit_number ORDER BY contract_date)
    QUALIFY previous_sale_id IS NOT NULL
"""


def repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each resale with the same dwelling's previous sale to compute the holding period and price growth."""
    return pair_resales(read_table(spark, data_dir, "sale_history"))


STREET_COMPARABLES_SQL = f"""
    SELECT sale_id, coalesce(len(latest), 0)::INT AS n_comparables, latest[1].sale_id AS latest_comparable_id,
        list_median(list_transform(latest, lambda sale: sale.purchase_price)) AS comparable_median,
        purchase_price / comparable_median AS price_ratio
    FROM (
        SELECT *, max(struct_pack(contract_date, sale_id, purchase_price), 5) OVER (
            PARTITION BY locality, street_name ORDER BY contract_date
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS latest
        FROM ({PRICED_SALES_SQL}) WHERE locality IS NOT NULL AND street_name IS NOT NULL
    )
"""


def street_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale's price with the median of the five previous sales on the same street."""
    return compare_to_street_median(read_table(spark, data_dir, "sale_history"))


def nearest_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each newly published sale, find the five most similar past sales in its locality by size and date."""
    return find_most_similar_sales(
        read_table(spark, data_dir, "weekly_feed"),
        read_table(spark, data_dir, "sale_history"),
    )


INDEXED_DWELLING_VALUES_SQL = f"""
    SELECT sale_id, property_id, unit_number, purchase_price AS last_price,
        if(local_factor IS NULL, 'market', 'locality') AS basis,
        purchase_price * coalesce(local_factor, market_factor) AS indexed_value
    FROM (
        SELECT *,
            median(purchase_price) FILTER (contract_year = 2023 AND locality IS NOT NULL) OVER (PARTITION BY locality)
                / median(purchase_price) OVER (PARTITION BY locality, contract_year) AS local_factor,
            median(purchase_price) FILTER (contract_year = 2023) OVER ()
                / median(purchase_price) OVER (PARTITION BY contract_year) AS market_factor
        FROM ({PRICED_SALES_SQL}) WHERE contract_year <= 2023
    )
    WHERE property_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY property_id, unit_number ORDER BY contract_date DESC, sale_id DESC) = 1
"""


def indexed_dwelling_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dwelling's value in the last full year by indexing its latest price to the locality median."""
    return index_last_prices(
        read_table(spark, data_dir, "sale_history"), RUN_DATE.year - 1
    )


PROPERTY_ZONING_HISTORY_SQL = """
    WITH placed AS (
        SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY contract_date, sale_id) AS place,
            place - row_number() OVER (PARTITION BY property_id, zoning ORDER BY contract_date, sale_id) AS stretch
        FROM sale_history WHERE property_id IS NOT NULL AND contract_date IS NOT NULL AND zoning IS NOT NULL
    )
    SELECT property_id, (row_number() OVER periods)::INT AS period_no, zoning, min(contract_date) AS first_seen,
        max(contract_date) AS last_seen, count(*) AS n_sales, lead(min(contract_date)) OVER periods AS replaced_on
    FROM placed GROUP BY property_id, zoning, stretch
    WINDOW periods AS (PARTITION BY property_id ORDER BY min(place))
"""


def property_zoning_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each property's zoning periods from its sales to identify rezonings."""
    return build_zoning_periods(read_table(spark, data_dir, "sale_history"))


PROPERTY_IDENTITY_CLUSTERS_SQL = """
    WITH RECURSIVE spokes AS (
        SELECT DISTINCT property_id, min(property_id) OVER (PARTITION BY locality, street_name, house_number) AS linked
        FROM sale_history WHERE property_id || locality || street_name || house_number IS NOT NULL
    ), links AS (
        FROM spokes UNION SELECT linked, property_id FROM spokes
    ), reached(property_id, origin) AS (
        SELECT property_id, property_id FROM sale_history WHERE property_id IS NOT NULL
        UNION
        SELECT linked, origin FROM reached JOIN links USING (property_id) WHERE origin < linked
    )
    SELECT property_id, cluster_id, count(*) OVER cluster AS cluster_size,
        (sum(n) OVER cluster)::BIGINT AS cluster_sales
    FROM (SELECT property_id, min(origin) AS cluster_id FROM reached GROUP BY ALL)
    JOIN (SELECT property_id, count(*) AS n FROM sale_history GROUP BY ALL) USING (property_id)
    WINDOW cluster AS (PARTITION BY cluster_id)
"""


def property_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group property IDs into connected components by shared address to track renumbered properties."""
    return cluster_property_ids(read_table(spark, data_dir, "sale_history"))


def canonical_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelt and abbreviated street and locality names to a canonical spelling for exact-match searches."""
    return build_canonical_spellings(read_table(spark, data_dir, "sale_history"))


def respelt_area_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the buyer's search on standardized addresses so that it also matches sales with address typos."""
    sales = read_table(spark, data_dir, "sale_history")
    return fill_missing(
        search_sales(
            standardize_addresses(
                sales, checkpoint_dataframe(build_canonical_spellings(sales))
            ),
            BUYER_SEARCH,
        )
    )


def legal_description_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode legal descriptions into one row per lot, section and plan to track land across subdivisions."""
    sales = read_table_repartitioned(spark, data_dir, "sale_history")
    return split_parcels(
        sales.select("sale_id", "property_id", "contract_date", "legal_description")
    )


_LOTS_SQL = r"\d{1,18}(-\d{1,18})?"
_PLAN_GROUP_SQL = rf"(LOTS?)?{_LOTS_SQL}(,{_LOTS_SQL})*(/|PLAN)(SP)?\d{{1,18}}"
_PLAN_GROUPS_SQL = f"{_PLAN_GROUP_SQL}(&{_PLAN_GROUP_SQL})*"
PARCEL_SUBDIVISIONS_SQL = rf"""
    WITH RECURSIVE texts AS (
        SELECT *, translate(replace(legal_description, ' ', ''), 'acelnoprst', 'ACELNOPRST') AS text FROM plan_notices
        WHERE regexp_full_match(text, '{_PLAN_GROUPS_SQL}REPLACES{_PLAN_GROUPS_SQL}')
    ), items AS (
        SELECT notice_id, registered_on, side, regexp_extract(item, '^\d+')::BIGINT AS low,
            regexp_extract(item, '\d+$')::BIGINT AS high,
            regexp_extract(grouped, '(SP)\d+$', 1) || regexp_extract(grouped, '\d+$')::BIGINT AS plan
        FROM texts, (VALUES (1), (2)) AS sides(side), unnest(split(split(text, 'REPLACES')[side], '&')) AS g(grouped),
            unnest(split(regexp_extract(grouped, '[\d,-]+'), ',')) AS i(item)
        QUALIFY bool_and(low <= high AND high - low < {MAX_RANGE_LENGTH}) OVER (PARTITION BY notice_id)
    ), parcels AS (
        SELECT notice_id, registered_on, side, unnest(generate_series(low, high)) || '/' || plan AS parcel FROM items
    ), links AS (
        SELECT DISTINCT earlier.parcel, later.parcel AS successor
        FROM parcels AS earlier JOIN parcels AS later USING (notice_id)
        WHERE earlier.side = 2 AND later.side = 1 AND earlier.parcel <> later.parcel
    ), chains(parcel, successor, n_links) USING KEY (parcel, successor) AS (
        SELECT parcel, successor, 1 FROM links
        UNION ALL
        SELECT DISTINCT chains.parcel, links.successor, chains.n_links + 1
        FROM chains JOIN links ON links.parcel = chains.successor
        ANTI JOIN recurring.chains AS known ON known.parcel = chains.parcel AND known.successor = links.successor
    )
    SELECT parcel, successor, n_links, created_on, successor NOT IN (SELECT parcel FROM links) AS is_current
    FROM chains JOIN (
        SELECT parcel AS successor, min(registered_on) AS created_on FROM parcels WHERE side = 1 GROUP BY ALL
    ) USING (successor)
    WHERE parcel <> successor
"""


def parcel_subdivisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each parcel to its direct and transitive successors in the plan register. Quarantine unparseable notices."""
    notices = validate_notices(read_table(spark, data_dir, "plan_notices"))
    materialize(notices.unreadable, "unreadable_notices")
    return find_parcel_successors(notices.readable)


PARCEL_SALE_LINEAGE_SQL = rf"""
    WITH pairs AS MATERIALIZED ({PARCEL_SUBDIVISIONS_SQL}), texts AS (
        SELECT *, translate(replace(legal_description, ' ', ''), 'alnopst', 'ALNOPST') AS text
        FROM (
            SELECT 0 AS list, sale_id AS id, * FROM sale_history
            UNION ALL BY NAME SELECT 1 AS list, lot_sale_id AS id, * FROM lot_sales
        )
        WHERE purchase_price > 0 AND regexp_full_match(text, '{_PLAN_GROUPS_SQL}')
    ), sold AS MATERIALIZED (
        SELECT list, id, contract_date, purchase_price, if(area > 0, purchase_price / area, NULL) AS rate,
            regexp_extract(item, '^\d+')::BIGINT AS low, regexp_extract(item, '\d+$')::BIGINT AS high,
            regexp_extract(grouped, '(SP)\d+$', 1) || regexp_extract(grouped, '\d+$')::BIGINT AS plan
        FROM texts, unnest(split(text, '&')) AS g(grouped),
            unnest(split(regexp_extract(grouped, '[\d,-]+'), ',')) AS i(item)
        QUALIFY bool_and(low <= high) OVER (PARTITION BY list, id)
    ), earlier AS (
        SELECT parcel, successor, n_links, created_on,
            contract_date AS before_date, purchase_price AS before_price, rate AS before_rate
        FROM pairs JOIN sold ON plan = split_part(parcel, '/', 2)
        WHERE split_part(parcel, '/', 1)::BIGINT BETWEEN low AND high AND contract_date < created_on
        QUALIFY 1 = row_number() OVER (PARTITION BY parcel, successor ORDER BY contract_date DESC, list DESC, id DESC)
    ), later AS (
        SELECT parcel, successor, contract_date AS after_date, purchase_price AS after_price, rate AS after_rate
        FROM pairs JOIN sold ON plan = split_part(successor, '/', 2)
        WHERE split_part(successor, '/', 1)::BIGINT BETWEEN low AND high AND contract_date >= created_on
        QUALIFY 1 = row_number() OVER (PARTITION BY parcel, successor ORDER BY contract_date, list DESC, id DESC)
    )
    SELECT *, after_price / before_price AS price_ratio, after_rate / before_rate AS rate_ratio
    FROM earlier JOIN later USING (parcel, successor)
"""


def parcel_sale_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each parcel's last sale price with the first sale price of each of its successors."""
    successors = find_parcel_successors(
        validate_notices(read_table(spark, data_dir, "plan_notices")).readable
    )
    sales = union_land_sales(
        read_table_repartitioned(spark, data_dir, "sale_history"),
        read_table(spark, data_dir, "lot_sales"),
    )
    return compare_across_lineage(successors, sales)


_DONORS_SQL = " ".join(f"""
    LEFT JOIN (
        SELECT taker.sale_id, giver.sale_id AS {name}_from, giver.{name} AS given_{name}
        FROM (FROM sale_history WHERE ({has_value}) IS NOT TRUE) AS taker
        JOIN (FROM sale_history WHERE {has_value}) AS giver
            ON taker.property_id = giver.property_id AND taker.unit_number IS NOT DISTINCT FROM giver.unit_number
        WHERE taker.contract_date IS NOT NULL AND giver.contract_date IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY taker.sale_id
            ORDER BY abs(taker.contract_date - giver.contract_date), giver.contract_date, giver.sale_id DESC)
    ) USING (sale_id)
    """ for name, has_value in HAS_VALUE_CONDITIONS.items())
BACKFILL_SALE_ATTRIBUTES_SQL = f"""
    SELECT sale_id, coalesce(given_area, area) AS area, coalesce(given_zoning, zoning) AS zoning,
        coalesce(given_post_code, post_code) AS post_code, area_from, zoning_from, post_code_from
    FROM sale_history {_DONORS_SQL}
"""


def backfill_sale_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing areas, zonings and post codes from the dwelling's other sales so searches can filter on them."""
    backfilled_sales = backfill_attributes(read_table(spark, data_dir, "sale_history"))
    return backfilled_sales.select(
        "sale_id",
        *HAS_VALUE_CONDITIONS,
        *(f"{name}_from" for name in HAS_VALUE_CONDITIONS),
    )
