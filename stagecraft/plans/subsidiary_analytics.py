"""Analytics over subsidiary records and the staged ``financial_statement`` table:
filings, ownership, status, history, changes between filings and spelling
variants of business activities.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagecraft.functions import text as T
from stagecraft.functions import values as V
from stagecraft.operators import tables as ops
from stagecraft.plans import subsidiaries as S
from stagecraft.sources.tables import read_table

COMPARED = ["kegiatan_usaha", "lokasi", "tahun_komersil", "status_operasi", "jumlah_aset",
            "satuan", "mata_uang", "persentase"]


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = S.subsidiaries(read_table(spark, base_dir, "pdf_table_rows"))
    return recs.withColumns(S.filing_parts())


def per_filing(records: DataFrame) -> DataFrame:
    base = V.base_units("jumlah_aset", "satuan")
    active = F.lower(T.strip("status_operasi")) == "aktif"
    return records.groupBy("doc_id", "mata_uang").agg(
        F.count(F.lit(1)).alias("subsidiaries"),
        F.count(F.when(active, 1)).alias("active"),
        F.coalesce(F.sum(base), F.lit(0)).cast("decimal(38,0)").alias("assets_base"),
        F.count(F.when(base.isNull(), 1)).alias("unscaled"),
    )


def bands(records: DataFrame) -> DataFrame:
    p = F.col("persentase")
    band = (F.when(p.isNull(), "unknown").when(p == 100, "wholly").when(p > 50, "majority")
            .when(p == 50, "half").otherwise("minority"))
    return records.groupBy("period", band.alias("band")).agg(
        F.count(F.lit(1)).alias("subsidiaries"), F.avg(p.cast("double")).alias("avg_pct"))


def status_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("period", F.lower(T.strip("status_operasi")).alias("status")).agg(
        F.count(F.lit(1)).alias("subsidiaries"), F.countDistinct("doc_id").alias("documents"))


def first_per_name(records: DataFrame, by: list[str]) -> DataFrame:
    """One record per ``by`` + name: the one with the smallest ``no`` as a number."""
    named = records.filter(F.col("nama").isNotNull())
    w = Window.partitionBy(*by, "nama").orderBy(F.col("no").isNull(), *ops.numeric_order("no"), F.col("table_idx"))
    return named.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def history(records: DataFrame) -> DataFrame:
    one = first_per_name(records, ["issuer", "period"]).withColumn("__rank", S.period_rank())
    return one.groupBy("issuer", "nama").agg(
        F.countDistinct("period").alias("filings"),
        F.min_by("period", "__rank").alias("first_period"),
        F.max_by("period", "__rank").alias("last_period"),
        F.min_by("jumlah_aset", "__rank").alias("first_assets"),
        F.max_by("jumlah_aset", "__rank").alias("last_assets"),
    )


def changes(records: DataFrame) -> DataFrame:
    """Names added, removed or changed between each filing and the issuer's previous one."""
    filings = (records.select("issuer", "period").distinct()
               .withColumn("__rank", S.period_rank()))
    w = Window.partitionBy("issuer").orderBy("__rank")
    pairs = (filings.withColumn("prior_period", F.lag("period").over(w))
             .filter(F.col("prior_period").isNotNull()).select("issuer", "period", "prior_period"))
    one = first_per_name(records, ["issuer", "period"]).select("issuer", "period", "nama", *COMPARED)
    later = one.join(pairs, ["issuer", "period"])
    earlier = one.withColumnRenamed("period", "prior_period").join(pairs, ["issuer", "prior_period"])
    l = later.select("issuer", "period", "prior_period", "nama",
                     F.struct(*COMPARED).alias("new"))
    e = earlier.select("issuer", "period", "prior_period", "nama",
                       F.struct(*COMPARED).alias("old"))
    both = l.join(e, ["issuer", "period", "prior_period", "nama"], "full_outer")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("new").eqNullSafe(F.col("old")), "changed"))
    return (both.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("issuer", "period", "prior_period", "nama", "change"))


def shared(records: DataFrame) -> DataFrame:
    one = first_per_name(records, ["issuer", "period"])
    return (one.groupBy("period", "nama")
            .agg(F.countDistinct("issuer").alias("issuers"),
                 F.sum("persentase").cast("decimal(15,2)").alias("total_pct"))
            .filter(F.col("issuers") >= 2))


def staged_sources(staged: DataFrame, records: DataFrame) -> DataFrame:
    """Every distinct staged row with each filing that reports it, or with a null ``doc_id``."""
    rows, reported = staged.select(*S.STAGED).distinct(), records.select("doc_id", *S.STAGED).distinct()
    same = reduce(and_, [rows[c].eqNullSafe(reported[c]) for c in S.STAGED])
    return rows.join(reported, same, "left").select(*[rows[c] for c in S.STAGED], "doc_id")


def currency_mix(records: DataFrame, rates: DataFrame) -> DataFrame:
    """Assets of each filing by currency, also in rupiah at the filing's own rates, and their shares."""
    base = F.coalesce(F.sum(V.base_units("jumlah_aset", "satuan")), F.lit(0)).cast("decimal(38,0)")
    filing = ["doc_id", "issuer", "period"]
    rate = rates.distinct().withColumnRenamed("currency", "mata_uang")
    rupiah = F.col("assets_base").cast("double") * F.col("idr_per_unit").cast("double")
    valued = (records.groupBy(*filing, "mata_uang").agg(base.alias("assets_base"))
              .join(rate, ["doc_id", "mata_uang"], "left").withColumn("assets_idr", rupiah))
    # One row a currency, so a filing's rows are few.
    together = Window.partitionBy("doc_id")
    total = F.sum("assets_idr").over(together)
    known = F.count("assets_idr").over(together) == F.count(F.lit(1)).over(together)
    return valued.select("issuer", "period", "mata_uang", "assets_base", "assets_idr",
                         F.when(known & (total != 0), F.try_divide("assets_idr", total)).alias("share"))


def activity_totals(staged: DataFrame) -> DataFrame:
    base = V.base_units("jumlah_aset", "satuan")
    return staged.groupBy(T.remove_spaces("kegiatan_usaha").alias("activity"), "mata_uang").agg(
        F.count(F.lit(1)).alias("subsidiaries"),
        F.coalesce(F.sum(base), F.lit(0)).cast("decimal(38,0)").alias("assets_base"),
        F.avg(F.col("persentase").cast("double")).alias("avg_pct"),
    )


def spelling_variants(staged: DataFrame) -> DataFrame:
    acts = staged.filter(F.col("kegiatan_usaha").isNotNull())
    per_value = (acts.groupBy(T.remove_spaces("kegiatan_usaha").alias("activity_key"),
                              "kegiatan_usaha")
                 .agg(F.count(F.lit(1)).alias("n")))
    pick = F.struct((-F.col("n")).alias("neg_n"), F.col("kegiatan_usaha").alias("v"))
    return (per_value.groupBy("activity_key")
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("rows"),
                 F.min_by("kegiatan_usaha", pick).alias("most_common"))
            .filter(F.col("spellings") >= 2))


# --- jobs over a dataset folder ---------------------------------------------

def subsidiaries_per_filing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subsidiaries, active ones and assets in base units per filing and currency."""
    return per_filing(_records(spark, base_dir))


def ownership_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wholly, majority, half and minority owned subsidiaries per period."""
    return bands(_records(spark, base_dir))


def status_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operating status counts per period, case and padding ignored."""
    return status_counts(_records(spark, base_dir))


def subsidiary_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filings and first/last reported assets per issuer and subsidiary."""
    return history(_records(spark, base_dir))


def subsidiary_changes_between_filings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subsidiaries added, removed or changed between consecutive filings."""
    return changes(_records(spark, base_dir))


def shared_subsidiaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names reported by several issuers in one period, with combined ownership."""
    return shared(_records(spark, base_dir))


def activity_assets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assets in base units per business activity and currency of the staged table."""
    return activity_totals(read_table(spark, base_dir, "financial_statement"))


def activity_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activities staged under spellings that differ only in spaces."""
    return spelling_variants(read_table(spark, base_dir, "financial_statement"))


def staged_subsidiary_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The filings that report each staged subsidiary."""
    return staged_sources(read_table(spark, base_dir, "financial_statement"), _records(spark, base_dir))


def subsidiary_currency_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assets per issuer, period and currency, with each currency's share."""
    return currency_mix(_records(spark, base_dir), read_table(spark, base_dir, "filing_rates"))
