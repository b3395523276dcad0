"""Read interface to the star schema for reports and analyses, whether it is stored or derived on the fly.

Callers request the columns they need and get the cheapest plan for them: `StoredStar` joins only the
tables that contain those columns, and `LiveStar` derives them in a single pass over the listings.
"""

import functools
import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, collect_list, explode, length

from starkiln.functions.means import round_to_stored_precision
from starkiln.operators.joins import lookup_join, shuffle_join
from starkiln.operators.narrowing import prefilter_by_keys
from starkiln.sources.raw import Sources
from starkiln.sources.scratch import stage
from starkiln.sources.stores import TableStore, conform_to_schema
from starkiln.warehouse import fact, listings, reviews, views
from starkiln.warehouse.layout import AMENITY_IDS, TABLES

MEASURES = {"rating": fact.rating, "elite_count": fact.elite_count}


class Star(ABC):
    """Base class for star schema access, used by all reports, checks, analyses and models."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return a warehouse table conformed to its schema in `layout.TABLES`."""
        if name not in TABLES:
            raise ValueError(
                f"{name!r} is not one of the warehouse tables {list(TABLES)}"
            )
        if name not in self._tables:
            self._tables[name] = conform_to_schema(self._open(name), TABLES[name])
        return self._tables[name]

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLES}

    def create_views(self) -> None:
        """Register all warehouse tables and views as temporary views under their own names."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)
        for name in self._view_definitions():
            self.view(name)

    def view(self, name: str) -> DataFrame:
        """Register a view and the tables it references as temporary views, and return it as a DataFrame."""
        definition = self._view_definitions()[name]
        for table in views.referenced_tables(definition):
            self.table(table).createOrReplaceTempView(table)
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {views.qualify_table_names(definition)}"
        )
        return self.spark.table(name)

    def sql(self, question: str, **parameters: object) -> DataFrame:
        """Run a Spark SQL query over the tables and views, binding `parameters` to markers such as `:state`."""
        self.create_views()
        return self.spark.sql(question, args=parameters)

    def reviews(self) -> DataFrame:
        return self.table("review")

    def review_lengths(self) -> DataFrame:
        """Return the warehouse reviews with `text_length` in place of `text`."""
        return self.reviews().withColumn("text_length", length("text")).drop("text")

    def vote_totals(self) -> DataFrame:
        """Return weighted review totals per business; see `fact.vote_totals`."""
        return fact.vote_totals(self.weighted_reviews())

    def with_business(self, reviews_df: DataFrame, *columns: str) -> DataFrame:
        """Add business columns to review-level rows, dropping those with no matching business."""
        return lookup_join(
            reviews_df,
            self.businesses(*columns),
            "business_id",
            skewed_like=self._review_keys(),
        )

    @abstractmethod
    def businesses(self, *columns: str) -> DataFrame:
        """Return one row per business with `business_id` and the requested columns.

        Supports the descriptive columns of the business and amenity dimensions, `category_names` (an
        array), `rating` (the fact table's mean stars at stored precision) and `elite_count`.
        """

    @abstractmethod
    def categories(self, *columns: str) -> DataFrame:
        """Return `businesses(*columns)` with one row per business and `category_name`."""

    @abstractmethod
    def reviews_around(self, businesses: DataFrame) -> DataFrame:
        """Prefilter warehouse reviews to a small set of businesses at scan time. Some other reviews may remain."""

    @abstractmethod
    def with_measure(self, businesses: DataFrame, measure: str) -> DataFrame:
        """Add `rating` or `elite_count` to a small set of businesses without computing it for all the others."""

    @abstractmethod
    def weighted_reviews(self) -> DataFrame:
        """Return the warehouse reviews with `weight`, `has_account` and `author_stars`."""

    def _view_definitions(self) -> dict[str, str]:
        return views.VIEWS

    @abstractmethod
    def _open(self, name: str) -> DataFrame:
        """Read or derive the named warehouse table."""

    @abstractmethod
    def _review_keys(self) -> DataFrame:
        """Return a table that is cheap to scan and approximates the warehouse reviews' `business_id` distribution."""


class LiveStar(Star):
    """Star schema defined as lazy queries over the raw sources."""

    def __init__(self, sources: Sources):
        super().__init__(sources.spark)
        self.sources = sources

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> "LiveStar":
        return cls(Sources.from_folder(spark, source_dir))

    def businesses(self, *columns: str) -> DataFrame:
        attribute_cols = [name for name in columns if name not in MEASURES]
        df = listings.project_listings(
            self.sources.businesses, "business_id", *attribute_cols
        )
        measures = [name for name in columns if name in MEASURES]
        return self._measured(df, self.sources.reviews, *measures) if measures else df

    def categories(self, *columns: str) -> DataFrame:
        df = self.businesses("category_names", *columns)
        return df.select(
            "business_id", *columns, explode("category_names").alias("category_name")
        )

    def reviews_around(self, businesses: DataFrame) -> DataFrame:
        members = reviews.elite_members(self.sources.elite_years)
        return reviews.select_review_versions(
            self._versions_around(businesses), members, self.sources.reviews
        )

    def with_measure(self, businesses: DataFrame, measure: str) -> DataFrame:
        return self._measured(businesses, self._versions_around(businesses), measure)

    def review_lengths(self) -> DataFrame:
        # Cleaning preserves text length, so the length can be computed from the raw text at scan time.
        lengths_df = self.sources.reviews.withColumn("text_length", length("text"))
        return reviews.select_review_versions(
            lengths_df, reviews.elite_members(self.sources.elite_years)
        )

    def weighted_reviews(self) -> DataFrame:
        return self._weighted(self.sources.reviews)

    def _weighted(self, versions: DataFrame) -> DataFrame:
        members = reviews.weighted_members(
            self.sources.elite_years, self.sources.reviewers
        )
        return reviews.select_review_versions(versions, members, self.sources.reviews)

    def _measured(
        self, businesses: DataFrame, versions: DataFrame, *measures: str
    ) -> DataFrame:
        aggregates = (MEASURES[name]().alias(name) for name in measures)
        df = businesses.join(
            self._weighted(versions).groupBy("business_id").agg(*aggregates),
            "business_id",
            "left",
        )
        return df.fillna({"elite_count": 0}) if "elite_count" in measures else df

    def _versions_around(self, businesses: DataFrame) -> DataFrame:
        """Prefilter to all versions of the businesses' reviews, since a later version can change `business_id`."""
        candidate_reviews = prefilter_by_keys(
            self.sources.reviews, businesses, "business_id"
        )
        return prefilter_by_keys(self.sources.reviews, candidate_reviews, "review_id")

    def _open(self, name: str) -> DataFrame:
        sources = self.sources
        match name:
            case "business":
                return listings.build_business_dimension(sources.businesses)
            case "category":
                return listings.build_category_dimension(sources.businesses)
            case "business_category":
                return listings.business_category(
                    sources.businesses, self.table("category")
                )
            case "review":
                return reviews.select_reviews_with_text(
                    sources.reviews, reviews.elite_members(sources.elite_years)
                )
            case "elite":
                return reviews.build_elite_dimension(
                    sources.elite_years, sources.reviewers
                )
            case "tendency":
                return fact.build_tendency_fact(
                    fact.fact_base_from_listings(sources.businesses),
                    self.weighted_reviews(),
                )
            case _:
                return listings.build_amenity_dimension(sources.businesses, name)

    def _review_keys(self) -> DataFrame:
        return self.sources.reviews


class StoredStar(Star):
    """Star schema backed by tables already loaded into a store."""

    def __init__(self, store: TableStore):
        super().__init__(store.spark)
        self.store = store
        self._vote_totals: DataFrame | None = None
        self._vote_totals_lock = threading.Lock()

    def businesses(self, *columns: str) -> DataFrame:
        projections = [
            self.table(table).select("business_id", *table_cols)
            for table in ("business", *AMENITY_IDS)
            if (table_cols := [name for name in columns if name in TABLES[table].names])
        ]
        if measures := [name for name in columns if name in MEASURES]:
            fact_df = self.table("tendency").withColumn(
                "rating", round_to_stored_precision("average_stars")
            )
            projections.append(fact_df.select("business_id", *measures))
        projections = projections or [self.table("business").select("business_id")]
        df = functools.reduce(
            lambda left, right: shuffle_join(left, right, "business_id"), projections
        )
        if "category_names" in columns:
            # collect_list is bounded: a business's category names all come from a single listing field.
            names_df = (
                self._named_links()
                .groupBy("business_id")
                .agg(collect_list("category_name").alias("names"))
            )
            df = shuffle_join(df, names_df, "business_id", "left")
            df = df.withColumn("category_names", coalesce("names", array())).drop(
                "names"
            )
        return df

    def categories(self, *columns: str) -> DataFrame:
        return shuffle_join(
            self._named_links(), self.businesses(*columns), "business_id"
        )

    def reviews_around(self, businesses: DataFrame) -> DataFrame:
        return prefilter_by_keys(self.reviews(), businesses, "business_id")

    def with_measure(self, businesses: DataFrame, measure: str) -> DataFrame:
        return shuffle_join(businesses, self.businesses(measure), "business_id")

    def weighted_reviews(self) -> DataFrame:
        return reviews.with_weights(self.reviews(), self.table("elite"))

    def vote_totals(self) -> DataFrame:
        """Materialize the vote totals once for all reports, since they require the dashboard's only large join."""
        with self._vote_totals_lock:
            if self._vote_totals is None:
                self._vote_totals = stage(super().vote_totals(), "vote-totals")
            return self._vote_totals

    def _view_definitions(self) -> dict[str, str]:
        return views.VIEWS | views.read_view_definitions(self.store)

    def _named_links(self) -> DataFrame:
        return lookup_join(
            self.table("business_category"), self.table("category"), "category_id"
        ).drop("category_id")

    def _open(self, name: str) -> DataFrame:
        return self.store.read(name)

    def _review_keys(self) -> DataFrame:
        return self.reviews()
