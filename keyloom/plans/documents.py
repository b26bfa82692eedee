"""Document jobs over person batches and the stored index.

The person batches arrive in ``batch_no`` order; ``seq`` orders every row and
rises with ``batch_no``; rows with equal ``seq`` are identical re-sends. The
stored index holds one row per ``_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.convert import decimal_to_double, doc_normalize
from keyloom.functions.keys import doc_id_composite, doc_id_composite_safe, doc_id_single, with_doc_id
from keyloom.functions.temporal import format_millis
from keyloom.functions.text import name_normal_form
from keyloom.operators import merge as M
from keyloom.operators.graph import connected_components, star_edges, with_component_sizes
from keyloom.operators.terms import document_frequency, single_analyzer_terms, term_table
from keyloom.plans.incremental import load_document_batches
from keyloom.plans.index import DocumentIndex
from keyloom.plans.loads import key_rejects, load_documents
from keyloom.session import read_table, run_dir, use_utc, write_once
from keyloom.sources.documents import document_json, read_json_lines, write_documents, write_json_lines

PERSON_KEY = ["name", "birthday"]
DOCUMENT_COLUMNS = [
    "_id", "batch_no", "seq", "name", "birthday", "age", "description", "decimal", "attrs", "source", "updated_at",
]


def persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """The person batches in a UTC session."""
    use_utc(spark)
    return read_table(spark, base_dir, "person_batches")


def stored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored document index in a UTC session."""
    use_utc(spark)
    return read_table(spark, base_dir, "stored_documents")


def person_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per seq (re-sends are identical rows)."""
    return persons(spark, base_dir).dropDuplicates(["seq"])


def keyed_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch rows with a usable composite key, with their ``_id``."""
    rows = persons(spark, base_dir).where(F.col("birthday").isNotNull() & F.col("name").isNotNull())
    return with_doc_id(rows, PERSON_KEY)


def person_documents(spark: SparkSession, base_dir: str, *fields: str) -> DataFrame:
    """The named fields of one document per composite id, the greatest seq winning (for
    analysis). Other columns are not read."""
    return M.pick_one_per_key(keyed_persons(spark, base_dir).select("_id", "seq", *fields), "_id", "seq")


# ---- ids and conversions -------------------------------------------------


def single_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The name column alone as the id."""
    return person_rows(spark, base_dir).select("seq", doc_id_single(F.col("name")).alias("_id"))


def composite_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """MD5 of name followed by birthday's text."""
    return person_rows(spark, base_dir).select(
        "seq", doc_id_composite([F.col("name"), F.col("birthday")]).alias("_id")
    )


def safe_composite_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """MD5 of the JSON array of the key texts: no collisions, never NULL."""
    return person_rows(spark, base_dir).select(
        "seq", doc_id_composite_safe([F.col("name"), F.col("birthday")]).alias("_id")
    )


def birthday_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Birthdays as millisecond UTC text, NULL as the epoch (one row per seq)."""
    return person_rows(spark, base_dir).select("seq", format_millis(F.col("birthday")).alias("birthday"))


def decimal_doubles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decimals as the nearest doubles (one row per seq)."""
    return person_rows(spark, base_dir).select("seq", decimal_to_double(F.col("decimal")).alias("decimal"))


def normalized_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every person row in document form, columns in order."""
    return doc_normalize(persons(spark, base_dir))


def null_key_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose composite key is unusable, written to a reject table."""
    rejects = key_rejects(person_rows(spark, base_dir), PERSON_KEY, reject_empty=True).select(
        "seq", "name", "batch_no", "reason"
    )
    out = run_dir(spark, "rejects")
    rejects.write.parquet(out)
    return spark.read.parquet(out)


def distinct_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person rows with exact duplicates (map column included) removed."""
    return M.distinct_rows(persons(spark, base_dir))


# ---- full loads ------------------------------------------------------------


def _finish_load(spark: SparkSession, load, name: str) -> DataFrame:
    out = run_dir(spark, name)
    write_documents(load.documents, f"{out}/documents")
    if load.rejects is not None:
        load.rejects.write.parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/documents")


def _load(spark: SparkSession, base_dir: str, strategy: str, recreate: bool = False, key=PERSON_KEY):
    return load_documents(
        persons(spark, base_dir),
        existing=stored_documents(spark, base_dir),
        key=key,
        strategy=strategy,
        recreate=recreate,
        index_name="persons",
    )


def load_replace(spark: SparkSession, base_dir: str) -> DataFrame:
    """All batches onto the stored index under replace; writes documents and rejects."""
    return _finish_load(spark, _load(spark, base_dir, "replace"), "persons-replace")


def load_skip(spark: SparkSession, base_dir: str) -> DataFrame:
    """All batches onto the stored index under skip; writes documents and rejects."""
    return _finish_load(spark, _load(spark, base_dir, "skip"), "persons-skip")


def load_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """All batches onto the stored index under upsert; writes documents and rejects."""
    return _finish_load(spark, _load(spark, base_dir, "upsert"), "persons-upsert")


def _recreated(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored index after a load that discards it."""
    index = DocumentIndex(spark, run_dir(spark, "persons-recreate"), "persons")
    index.put_table(stored_documents(spark, base_dir))
    index.load(persons(spark, base_dir), PERSON_KEY, "replace", discard=True)
    return index.documents()


def load_recreate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discard the stored index and load all batches under replace, as one step."""
    return _recreated(spark, base_dir).select(*DOCUMENT_COLUMNS[:-2], F.lit(None).cast("string").alias("source"),
                                              F.lit(None).cast("timestamp").alias("updated_at"))


def load_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """All batches with no key: every row a new document beside the stored ones."""
    return _finish_load(spark, _load(spark, base_dir, "replace", key=[]), "persons-append").select(
        *DOCUMENT_COLUMNS
    )


def load_single_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """A fresh index keyed on the name column alone, under replace."""
    load = load_documents(persons(spark, base_dir), key=["name"], strategy="replace", index_name="persons")
    return _finish_load(spark, load, "persons-by-name")


PERSON_ANALYZERS = {"name": ["ngram"], "description": ["standard"]}


def load_with_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace load with analyzers; the term table comes from the written
    documents, so replaced text leaves no terms."""
    load = load_documents(
        persons(spark, base_dir),
        existing=stored_documents(spark, base_dir),
        key=PERSON_KEY,
        strategy="replace",
        analyzers=PERSON_ANALYZERS,
        index_name="persons",
    )
    out = run_dir(spark, "persons-terms")
    write_documents(load.documents, f"{out}/documents")
    load.rejects.write.parquet(f"{out}/rejects")
    docs = spark.read.parquet(f"{out}/documents")
    term_table(docs, PERSON_ANALYZERS).write.parquet(f"{out}/terms")
    return spark.read.parquet(f"{out}/terms")


def merged_term_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Document frequency and total term count per field, analyzer and term of the merged index."""
    return document_frequency(load_with_terms(spark, base_dir))


def load_incremental(spark: SparkSession, base_dir: str, target: str | None = None, stop_after: int | None = None):
    """Load the batches into the stored index one at a time under replace; a run
    that stopped goes on after its last recorded batch."""
    index = DocumentIndex(spark, target or run_dir(spark, "persons-incremental"), "persons")
    index.put_table(stored_documents(spark, base_dir))
    return load_document_batches(index, persons(spark, base_dir), PERSON_KEY, stop_after=stop_after)


FIRST_BATCHES = 6


def rebuild_named_index(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Renew the index ``Test`` in two runs. The first discards the stored documents
    and loads the first batches; the second finds the index by its name and adds
    the persons still missing."""
    root = root or run_dir(spark, "indexes")
    DocumentIndex(spark, root, "Test").put_table(stored_documents(spark, base_dir))
    rows, early = persons(spark, base_dir), F.col("batch_no") <= FIRST_BATCHES
    DocumentIndex(spark, root, "Test").load(rows.where(early), PERSON_KEY, "replace", discard=True)
    DocumentIndex(spark, root, "test").load(rows.where(~early), PERSON_KEY, "skip")
    return DocumentIndex(spark, root, "test").documents()


def index_mappings(spark: SparkSession, base_dir: str, strategy: str = "upsert") -> DataFrame:
    """How the index maps the fields that a load converts or analyses, and how many documents fill them."""
    index = DocumentIndex(spark, run_dir(spark, "indexes"), "persons")
    index.put_table(stored_documents(spark, base_dir))
    index.load(persons(spark, base_dir), PERSON_KEY, strategy, analyzers=PERSON_ANALYZERS)
    return index.mapped_fields()


# ---- merge decisions -------------------------------------------------------


def _origin(merged: DataFrame) -> DataFrame:
    return merged.select(
        "_id", F.when(F.col("seq").isNull(), "stored").otherwise("batch").alias("origin"), "seq"
    )


def _new_and_old(spark: SparkSession, base_dir: str):
    new = doc_normalize(keyed_persons(spark, base_dir))
    return new, stored_documents(spark, base_dir)


def skip_decision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which id the skip rule keeps from where: stored, or the first batch row."""
    new, old = _new_and_old(spark, base_dir)
    return _origin(M.merge_skip(old.select("_id"), new.select("_id", "seq")))


def replace_decision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which id the replace rule keeps from where: the latest batch row, or stored."""
    new, old = _new_and_old(spark, base_dir)
    return _origin(M.merge_replace(old.select("_id"), new.select("_id", "seq")))


def upsert_decision(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merged fields of every id under upsert."""
    new, old = _new_and_old(spark, base_dir)
    return M.merge_upsert(old, new).select("_id", "age", "description", "decimal", "attrs", "source")


def append_decision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored documents plus one new document per batch row."""
    new = doc_normalize(persons(spark, base_dir))
    return _origin(M.merge_append(stored_documents(spark, base_dir), new))


def recreate_decision(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch row each id holds once the stored index is discarded."""
    return _recreated(spark, base_dir).select("_id", "seq")


# ---- audits ------------------------------------------------------------------


def batch_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids one batch carries in several rows (distinct seq)."""
    return (
        keyed_persons(spark, base_dir)
        .groupBy("batch_no", "_id")
        .agg(
            F.countDistinct("seq").alias("n_rows"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .where(F.col("n_rows") >= 2)
    )


def merge_change_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch of a sequential replace load: rows, rejects, ids, inserts and
    replacements. An id is inserted by the first batch carrying it unless the
    stored index held it; every later batch replaces it. This needs no
    sequential replay: one aggregate of first batches per id and a join."""
    rows = persons(spark, base_dir)
    per_batch = rows.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("birthday").isNull() | F.col("name").isNull(), 1)).alias("n_rejected"),
    )
    ids = keyed_persons(spark, base_dir).select("batch_no", "_id").distinct()
    first = ids.groupBy("_id").agg(F.min("batch_no").alias("first_batch"))
    stored = stored_documents(spark, base_dir).select("_id", F.lit(True).alias("stored"))
    flagged = ids.join(first, "_id").join(stored, "_id", "left")
    inserted = (F.col("batch_no") == F.col("first_batch")) & F.col("stored").isNull()
    counts = flagged.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.count(F.when(inserted, 1)).alias("n_inserted"),
        F.count(F.when(~inserted, 1)).alias("n_replaced"),
    )
    return per_batch.join(counts, "batch_no", "left").select(
        "batch_no",
        "n_rows",
        "n_rejected",
        F.coalesce("n_ids", F.lit(0)).alias("n_ids"),
        F.coalesce("n_inserted", F.lit(0)).alias("n_inserted"),
        F.coalesce("n_replaced", F.lit(0)).alias("n_replaced"),
    )


DIFF_FIELDS = ["name", "birthday", "age", "description", "decimal", "attrs"]


def _same(c: str) -> F.Column:
    if c == "attrs":
        a = F.array_sort(F.map_entries(F.col("a.attrs")))
        b = F.array_sort(F.map_entries(F.col("b.attrs")))
        return a.eqNullSafe(b)
    return F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))


def document_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare the index before and after a replace load, field by field."""
    after = load_replace(spark, base_dir).alias("a")
    before = stored_documents(spark, base_dir).alias("b")
    joined = after.join(before, F.col("a._id") == F.col("b._id"), "left")
    n_changed = sum((F.when(_same(c), 0).otherwise(1) for c in DIFF_FIELDS), F.lit(0))
    status = (
        F.when(F.col("b._id").isNull(), "added")
        .when(F.col("a.seq").isNull(), "kept")
        .when(n_changed == 0, "unchanged")
        .otherwise("changed")
    )
    return joined.select(
        F.col("a._id").alias("_id"),
        status.alias("status"),
        F.when(F.col("b._id").isNull(), 0).otherwise(n_changed).cast("int").alias("n_fields_changed"),
    )


def upsert_map_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold attribute maps per id across all batches, later entries winning."""
    rows = keyed_persons(spark, base_dir).select("_id", "seq", "attrs")
    merged = M.merge_upsert(None, rows)
    return merged.select("_id", "attrs", F.size("attrs").cast("int").alias("n_keys"))


def name_variant_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names that differ only by case, surrounding space or Unicode form."""
    rows = persons(spark, base_dir).withColumn("name_norm", name_normal_form(F.col("name")))
    return (
        rows.groupBy("name_norm", "birthday")
        .agg(F.countDistinct("name").alias("n_variants"), F.countDistinct("seq").alias("n_rows"))
        .where(F.col("n_variants") >= 2)
    )


LONG_DESCRIPTION = 200


def person_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of ids linked by (birthday, normalised name) or by a shared
    description of at least 200 code points."""
    rows = keyed_persons(spark, base_dir)
    by_name = rows.select(
        F.concat(F.lit("n\u0001"), name_normal_form(F.col("name")), F.lit("\u0001"),
                 F.col("birthday").cast("string")).alias("grp"),
        F.col("_id").alias("node"),
    )
    by_text = rows.where(F.char_length("description") >= LONG_DESCRIPTION).select(
        F.concat(F.lit("d\u0001"), F.col("description")).alias("grp"), F.col("_id").alias("node")
    )
    members = by_name.unionByName(by_text)
    edges = star_edges(members, ["grp"])
    labels = connected_components(rows.select(F.col("_id").alias("node")), edges)
    sized = with_component_sizes(labels)
    return sized.select(
        F.col("node").alias("_id"), F.col("component").alias("cluster"),
        F.col("component_size").alias("cluster_size"),
    )


# ---- terms -------------------------------------------------------------------


def keyword_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each person document's description as one keyword term."""
    return single_analyzer_terms(person_documents(spark, base_dir, "description"), "description", "keyword")


def standard_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard word terms of each person document's description."""
    return single_analyzer_terms(person_documents(spark, base_dir, "description"), "description", "standard")


def ngram_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Character 1- and 2-grams of each person document's name."""
    return single_analyzer_terms(person_documents(spark, base_dir, "name"), "name", "ngram")


def analyzed_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword, standard and n-gram terms of name and description."""
    return term_table(person_documents(spark, base_dir, "name", "description"), {"name": ["ngram"], "description": ["ngram"]})


def stored_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword and standard terms of the stored index's name and description."""
    return term_table(stored_documents(spark, base_dir), {"name": [], "description": []})


def corpus_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard term counts of the shared document corpus."""
    docs = read_table(spark, base_dir, "documents")
    return single_analyzer_terms(docs, "text", "standard", id_col="doc_id")


# ---- sinks -------------------------------------------------------------------


def document_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the replace-loaded documents as JSON lines and read them back."""
    docs = load_replace(spark, base_dir)
    out = run_dir(spark, "persons-json")
    write_json_lines(docs, out)
    return document_json(read_json_lines(spark, out, docs.schema))


NEAR_COPY_THRESHOLD = 0.8


def description_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of distinct person descriptions whose word sets overlap by an
    estimated Jaccard of at least 0.8. Identical texts collapse to one entry
    first (with the rows carrying them counted), so exact copies never form
    pairs."""
    from keyloom.functions.text import standard_terms
    from keyloom.operators.similarity import near_copy_pairs

    rows = persons(spark, base_dir).dropDuplicates(["seq"]).where(F.col("description").isNotNull())
    texts = write_once(
        rows.groupBy(F.md5("description").alias("desc_id")).agg(
            F.first("description").alias("description"), F.count(F.lit(1)).alias("n_rows")
        ),
        "descriptions",
    )
    words = standard_terms(F.col("description"))
    pairs = near_copy_pairs(texts, "desc_id", words, NEAR_COPY_THRESHOLD)
    counts_a = texts.select(F.col("desc_id").alias("id_a"), F.col("n_rows").alias("n_rows_a"))
    counts_b = texts.select(F.col("desc_id").alias("id_b"), F.col("n_rows").alias("n_rows_b"))
    return pairs.join(counts_a, "id_a").join(counts_b, "id_b").select(
        F.col("id_a").alias("desc_a"), F.col("id_b").alias("desc_b"), "est_jaccard", "n_rows_a", "n_rows_b"
    )


def stored_id_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check every stored document's ``_id`` against the composite id its own
    name and birthday would get today. ``legacy`` ids will not be matched by
    a keyed load, so that load adds a second document for the same person;
    ``no_key`` documents lack a name or a readable birthday."""
    from keyloom.functions.temporal import parse_multi_format

    docs = stored_documents(spark, base_dir)
    born = parse_multi_format(F.col("birthday"))
    recomputed = doc_id_composite([F.col("name"), born])
    status = (
        F.when(recomputed.isNull(), "no_key")
        .when(recomputed == F.col("_id"), "match")
        .otherwise("legacy")
    )
    return docs.select("_id", recomputed.alias("recomputed_id"), status.alias("status"))
