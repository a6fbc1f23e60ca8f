"""Information-theoretic PII sanitisation using built-in Spark functions.

Masking an address is not enough if a nearby surname or street allows re-identification. Following
Sánchez and Batet ("C-sanitized", 2016), a term t discloses a protected entity c if their pointwise
mutual information (PMI) reaches a given fraction of the information content (IC) of c:

    PMI(c; t) = log p(c, t) / (p(c) p(t))  >=  IC(c) / strictness,  where IC(c) = -log p(c)

Probabilities are relative document frequencies. Entities are the identifiers detected by pattern
matching, and are always masked. In documents that contain an entity, a term that discloses it is
generalised to its prefix, or redacted if the prefix also discloses it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.corpus import (
    BROADCAST_BYTES,
    read_table,
    stored,
    select_texts,
    unwrap_documents,
    wrap_documents,
)
from paysieve.llm.identifiers import (
    IDENTIFIER_TYPES,
    SPANS_TYPE,
    IdentifierType,
    find_spans,
    replace_spans,
)
from paysieve.operators.joins import fits_broadcast, semi_join

TERM = IdentifierType("term", r"[\p{L}\p{N}\p{M}]+")
REDACTION_PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class RedactionPolicy:
    """The identifier types to protect and the thresholds for redacting related terms.

    At ``strictness`` 1, only terms that never occur without an entity disclose it; higher values
    also catch weaker associations. The term and entity must co-occur in at least ``min_texts``
    distinct texts. With ``min_texts`` 1, any rare word is treated like a name; a small corpus has
    many rare words, so 2 may work better. A generalised term keeps its first ``stem_chars``
    characters.
    """

    kinds: Sequence[IdentifierType] = IDENTIFIER_TYPES
    strictness: float = 1.25
    min_texts: int = 1
    stem_chars: int = 3


def sanitize(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Return ``docs`` with sanitised ``text`` and the replaced ``spans`` of the original text.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, and a replacement
    ``value``. Spans are ordered by kind (policy order, then terms) and then by start; spans of
    different kinds may overlap. Null texts and texts without identifiers are unchanged. Document
    ids are ignored. Duplicate rows count in the probabilities, but only once towards ``min_texts``.
    """
    disclosing_terms = _find_disclosing_terms(select_texts(docs), policy)
    df = wrap_documents(docs).withColumn("digest", _text_digest())
    identifiers = find_spans(F.col("text"), policy.kinds)
    if fits_broadcast(disclosing_terms, BROADCAST_BYTES):
        df = df.join(F.broadcast(disclosing_terms), "digest", "left")
    else:
        # Only texts with an identifier can have disclosing terms, so avoid shuffling the rest.
        pii_docs = df.filter(F.size(identifiers) > 0).join(
            disclosing_terms, "digest", "left"
        )
        df = pii_docs.unionByName(
            df.filter(F.size(identifiers) == 0), allowMissingColumns=True
        )

    def mask_span(span: Column) -> Column:
        return span.withField(
            "value", F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        )

    masked_spans = F.transform(identifiers, mask_span)
    spans = F.concat(masked_spans, F.coalesce("terms", F.array().cast(SPANS_TYPE)))
    sanitized_text = replace_spans(
        F.col("text"), F.col("spans"), lambda span: span["value"]
    )
    df = df.withColumn("spans", spans).select(
        "rest", sanitized_text.alias("text"), "spans"
    )
    return unwrap_documents(df, docs)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's identifiers, disclosing terms and sanitised text."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(kind: IdentifierType) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind.name)
        return F.size(spans).cast("long").alias(f"n_{kind.name}")

    identifiers = F.filter("spans", lambda span: span["kind"] != TERM.name)
    return sanitize(select_texts(read_table(spark, data_dir))).select(
        "doc_id",
        *map(count_spans, IDENTIFIER_TYPES),
        F.sha2(format_spans(identifiers), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(TERM),
        "text",
    )


def _find_disclosing_terms(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return the spans and replacements of the disclosing ``terms`` for each text ``digest``.

    Aggregates are materialised before joining so that adaptive execution can split skewed keys.
    """

    def blank_span(span: Column) -> Column:
        return F.repeat(F.lit(" "), span["end"] - span["start"])

    blanked = texts.withColumn("spans", find_spans(F.col("text"), policy.kinds)).select(
        _text_digest().alias("digest"),
        F.transform("spans", lambda s: F.xxhash64(s["kind"], s["value"])).alias(
            "entities"
        ),
        replace_spans(F.col("text"), F.col("spans"), blank_span).alias("text"),
    )
    # Use a generator because a filter would be pushed down and scan every text twice.
    pii_row = F.when(F.size("entities") > 0, F.array(F.struct(*blanked.columns)))
    pii_texts = stored(
        blanked.select(F.inline(pii_row))
        .groupBy("digest")
        .agg(*[F.first(name).alias(name) for name in ("entities", "text")], _copies())
    )
    disclosing_forms = stored(
        _find_disclosing_forms(pii_texts, blanked, texts.count(), policy)
    )

    term_span = F.explode(find_spans(F.col("text"), [TERM])).alias("span")
    forms = _term_forms(F.col("span.value"), policy)
    occurrences = pii_texts.select("digest", term_span).select(
        "*", F.posexplode(forms).alias("level", "form")
    )
    replacement = F.coalesce(
        F.get(forms, F.col("level") + 1), F.lit(REDACTION_PLACEHOLDER)
    )
    return stored(
        semi_join(
            occurrences, disclosing_forms, skewed=True, broadcast_bytes=BROADCAST_BYTES
        )
        .groupBy("digest", "span")
        .agg(F.max("level").alias("level"))
        .select("digest", F.col("span").withField("value", replacement).alias("span"))
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list("span")).alias("terms"))
    )


def _entity_occurrences(pii_texts: DataFrame, min_texts: int) -> DataFrame:
    """Return the text digests and document frequency of entities in at least ``min_texts`` texts.

    Entities that occur in exactly the same texts have identical statistics, so only one of them is
    kept. The terms in a list of addresses are therefore processed once, not once per address.
    """
    occurrences = pii_texts.select(
        "digest", "copies", F.explode(F.array_distinct("entities")).alias("entity")
    )
    entities = (
        occurrences.groupBy("entity")
        .agg(
            F.count("*").alias("texts"),
            F.sum("copies").alias("entity_documents"),
            F.bit_xor(F.xxhash64("digest")).alias("which_texts"),
        )
        .filter(F.col("texts") >= min_texts)
        .groupBy("which_texts", "entity_documents")
        .agg(F.min("entity").alias("entity"))
    )
    return occurrences.join(stored(entities), "entity").select(
        "digest", "entity", "entity_documents"
    )


def _find_disclosing_forms(
    pii_texts: DataFrame, corpus: DataFrame, n_docs: int, policy: RedactionPolicy
) -> DataFrame:
    """Return each ``form`` (a term or its prefix) that discloses an entity, per text ``digest``."""
    terms = F.array_distinct(F.regexp_extract_all("text", F.lit(TERM.pattern), 0))
    forms = F.flatten(
        F.transform(terms, lambda term: _term_forms(TERM.identity(term), policy))
    )
    form = F.explode(F.array_distinct(forms)).alias("form")
    frequencies = (
        corpus.select(form).groupBy("form").agg(F.count("*").alias("form_documents"))
    )

    information_content = F.log(F.lit(n_docs) / F.col("entity_documents"))
    pmi_threshold = information_content / policy.strictness

    def compute_pmi(cooccurrence_col: str) -> Column:
        return information_content + F.log(
            F.col(cooccurrence_col) / F.col("form_documents")
        )

    # Prune by the PMI upper bound: most forms are too common to disclose an entity even if they
    # appear in every document that contains it.
    cooccurrences = stored(
        pii_texts.select("digest", "copies", form)
        .join(stored(frequencies), "form")
        .join(stored(_entity_occurrences(pii_texts, policy.min_texts)), "digest")
        .filter(compute_pmi("entity_documents") >= pmi_threshold)
    )
    # An entity that occurs in every document has no information content for a term to disclose.
    is_informative = F.col("entity_documents") < n_docs
    disclosures = stored(
        cooccurrences.groupBy("entity", "entity_documents", "form", "form_documents")
        .agg(F.count("*").alias("texts"), F.sum("copies").alias("together"))
        .filter((F.col("texts") >= policy.min_texts) & is_informative)
        .filter(compute_pmi("together") >= pmi_threshold)
    )
    return (
        cooccurrences.join(disclosures, ["entity", "form"])
        .select("digest", "form")
        .distinct()
    )


def _term_forms(term: Column, policy: RedactionPolicy) -> Column:
    """Return an array of the term and, if it is long enough, its generalised prefix."""
    stem = F.concat(F.substring(term, 1, policy.stem_chars), F.lit("*"))
    return F.when(F.length(term) > policy.stem_chars, F.array(term, stem)).otherwise(
        F.array(term)
    )


def _text_digest() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def _copies() -> Column:
    return F.count("*").alias("copies")
