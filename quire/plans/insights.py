"""What the article store tells about papers, persons and institutions.

Each function takes ``(spark, root)``, where ``root`` holds the tables as
``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions import documents as D
from quire.operators import catalogue
from quire.operators import extract as X
from quire.operators import features as FT
from quire.operators import records as R
from quire.operators.categories import suggestions
from quire.operators.components import connected_components
from quire.operators.ranking import shared_group_rank
from quire.operators.search import search, write_index
from quire.plans import documents
from quire.session import work_dir
from quire.sources.tables import read_table


def paper_keywords(spark: SparkSession, root: str, terms: int = 10) -> DataFrame:
    """Index terms of every paper: the words that set its title and abstract apart from other papers.

    A term weighs n * ln((N + 1) / (d + 1)), where the paper holds it n times
    and d of all N papers hold it.  At equal weights the smaller term comes first.
    """
    papers = documents.paper_table(spark, root)
    texts = ["article_title", "abstract"]
    tokens = FT.tokenize(papers.select("doc_id", *[F.coalesce(c, F.lit("")).alias(c) for c in texts]), texts)
    out = work_dir(spark, "paper_terms")
    (
        tokens.select("doc_id", F.explode(F.concat(*map(FT.tokens_col, texts))).alias("term"))
        .where("term <> ''").groupBy("doc_id", "term").agg(F.count("*").alias("n"))
        .write.parquet(out)
    )
    held = spark.read.parquet(out)
    papers_with = held.groupBy("term").agg(F.count("*").alias("d"))
    total = papers.agg(F.count("*").alias("total"))
    weight = F.col("n") * F.log((F.col("total") + 1) / (F.col("d") + 1))
    weighed = held.join(papers_with, "term").join(F.broadcast(total)).select("doc_id", "term", weight.alias("weight"))
    best = Window.partitionBy("doc_id").orderBy(F.desc("weight"), "term")
    return weighed.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= terms).drop("_rank")


def institution_links(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of institutions that publish together, with the number of their common articles.

    Documents with the same article id are copies of one article, which counts once.
    """
    authors = documents.author_table(spark, root).where("affiliation <> ''").select("doc_id", "affiliation")
    named = R.parse_documents(documents.store_rows(spark, root)).where("valid").select("doc_id", D.article_id(F.col("_v")).alias("number"))
    named = R.one_per_doc(named.where("number IS NOT NULL"))
    article = F.coalesce(F.concat(F.lit("article "), "number"), F.concat(F.lit("document "), F.col("doc_id").cast("string")))
    out = work_dir(spark, "article_institutions")
    authors.join(named, "doc_id", "left").select(article.alias("article"), "affiliation").distinct().write.parquet(out)
    member = spark.read.parquet(out)
    side = lambda name: member.select("article", F.col("affiliation").alias(name))
    return (
        side("institution_a").join(side("institution_b"), "article").where("institution_a < institution_b")
        .groupBy("institution_a", "institution_b").agg(F.count("*").alias("articles"))
    )


def identified(authors: DataFrame) -> DataFrame:
    """Name the person behind every row of ``authors`` by the person's smallest row.

    Rows of one author name belong together if they share an affiliation or a
    co-author's name, directly or through other rows.  All rows that share such
    a trait are linked to one of them, never in pairs; a name that stands on a
    single row has no traits to compare.
    """
    node = F.struct(F.xxhash64("doc_id", "author_pos").alias("hash"), "doc_id", "author_pos")
    rows = authors.select("doc_id", "author_pos", "author", "affiliation", node.alias("node"))
    repeated = rows.where("author <> ''").groupBy("author").agg(F.count("*").alias("n")).where("n > 1")
    named = rows.join(repeated, "author", "left_semi")
    trait = lambda kind, value: [F.lit(kind).alias("kind"), F.col(value).alias("value")]
    others = rows.where("author <> ''").select("doc_id", F.col("author").alias("other")).distinct()
    traits = named.where("affiliation <> ''").select("node", "author", *trait("affiliation", "affiliation")).union(
        named.join(others, "doc_id").where("author <> other").select("node", "author", *trait("co-author", "other"))
    )
    out = work_dir(authors.sparkSession, "author_traits")
    traits.write.parquet(out)
    traits, shared = authors.sparkSession.read.parquet(out), ["author", "kind", "value"]
    centers = traits.groupBy(*shared).agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(traits.join(centers, shared).select(F.col("node").alias("a"), "b"))
    found = rows.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    persons = found.groupBy("component").agg(F.min(F.struct("doc_id", "author_pos")).alias("person"))
    return found.join(persons, "component").select(
        "doc_id", "author_pos", "author",
        F.col("person.doc_id").alias("person_doc_id"), F.col("person.author_pos").alias("person_author_pos"),
    )


def author_identities(spark: SparkSession, root: str) -> DataFrame:
    """The person behind every author row, see :func:`identified`."""
    return identified(documents.author_table(spark, root))


def author_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Persons ranked by their standing in the network of joint articles, with their number of articles."""
    authors = X.drop_null_rows(X.author_rows(documents.distinct_articles(spark, root)))
    out = work_dir(spark, "persons")
    identified(authors).write.parquet(out)
    rows, person = spark.read.parquet(out), F.struct("person_doc_id", "person_author_pos").alias("person")
    scores = shared_group_rank(rows.select(person, "doc_id"), "person", "doc_id")
    persons = rows.groupBy(person).agg(
        F.min_by("author", F.struct("doc_id", "author_pos")).alias("author"), F.count_distinct("doc_id").alias("articles")
    )
    return persons.join(scores, "person").select("person.*", "author", "articles", "score")


def search_papers(spark: SparkSession, root: str) -> DataFrame:
    """The ten most relevant stored papers for every search term."""
    index = work_dir(spark, "search_index")
    write_index(X.paper_rows(documents.distinct_articles(spark, root)), ["article_title", "abstract"], index)
    return search(read_table(spark, root, "search_terms").select("term_id", "keyword"), index)


def suggest_categories(spark: SparkSession, root: str) -> DataFrame:
    """A likely category for every stored article that has none, learned from all articles that have one."""
    return suggestions(documents.records_table(spark, root))


def article_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Every article of the page log and the document store once, in its newest version."""
    out = work_dir(spark, "catalogue")
    catalogue.merge(catalogue.stored_entries(read_table(spark, root, documents.DOCS)), out)
    catalogue.merge(catalogue.harvested_entries(read_table(spark, root, "api_pages")), out)
    return catalogue.read_catalogue(spark, out)
