"""Ontologies as axiom tables, and their OWL/XML export.

An axiom is a row ``(kind, subject, property, object, members, lang)``;
unused columns are null. Axiom sets are DataFrames combined with unions and
``distinct``, so building a knowledge graph is a distributed job rather
than an in-memory object model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.operators.recommend import entity_name

AXIOM_COLUMNS = ("kind", "subject", "property", "object", "members", "lang")
AXIOM_SCHEMA = (
    "kind string, subject string, property string, object string, members array<string>, lang string"
)

OBJECT_PROPERTY_KINDS = (
    "ObjectPropertyDomain",
    "ObjectPropertyRange",
    "InverseObjectProperties",
    "SubObjectPropertyOf",
    "FunctionalObjectProperty",
    "TransitiveObjectProperty",
    "ObjectPropertyAssertion",
)
DATA_PROPERTY_KINDS = ("DataPropertyDomain", "DataPropertyRange")


def axiom(kind, subject=None, prop=None, obj=None, members=None, lang=None) -> Column:
    """One axiom as a struct with the standard columns (missing ones null)."""

    def val(v, t="string"):
        if v is None:
            return F.lit(None).cast(t)
        return F.lit(v) if isinstance(v, str) else v

    return F.struct(
        val(kind).alias("kind"),
        val(subject).alias("subject"),
        val(prop).alias("property"),
        val(obj).alias("object"),
        val(members, "array<string>").alias("members"),
        val(lang).alias("lang"),
    )


def expand(df: DataFrame, *axioms: Column) -> DataFrame:
    """Each input row gives the listed axioms; the result is a set."""
    return df.select(F.inline(F.array(*axioms))).distinct()


def empty_axioms(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], AXIOM_SCHEMA)


def schema_axioms(specs: DataFrame) -> DataFrame:
    """Definition rows as axioms: restrictions become ``SubClassOf`` with a
    property, ``DisjointClasses`` members are sorted and de-duplicated."""
    kind = F.when(F.col("kind") == "ObjectSomeValuesFrom", F.lit("SubClassOf")).otherwise(F.col("kind"))
    members = F.when(
        F.col("kind") == "DisjointClasses", F.array_sort(F.array_distinct("members"))
    ).otherwise(F.col("members"))
    return specs.select(
        kind.alias("kind"), "subject", "property", "object", members.alias("members"), "lang"
    ).distinct()


def category_taxonomy(categories: DataFrame) -> DataFrame:
    """Per category C: ``C_Description`` under ``Description``, linked by ``hasDescription``."""
    c = F.col("category")
    d = F.concat(c, F.lit("_Description"))
    return expand(
        categories.select("category").distinct(),
        axiom("SubClassOf", d, None, "Description"),
        axiom("ObjectPropertyAssertion", c, "hasDescription", d),
        axiom("ObjectPropertyDomain", None, "hasDescription", c),
        axiom("ObjectPropertyRange", None, "hasDescription", d),
    )


def term_individuals(lemmas: DataFrame) -> DataFrame:
    """``ClassAssertion(lemma, category)`` per distinct pair of
    ``lemmas(category, lemmas array<string>)``."""
    pairs = lemmas.select("category", F.explode_outer(F.array_distinct("lemmas")).alias("lemma"))
    pairs = pairs.filter(F.col("lemma").isNotNull()).distinct()
    return pairs.select(F.inline(F.array(axiom("ClassAssertion", F.col("lemma"), None, F.col("category")))))


def property_axioms(facts: DataFrame) -> DataFrame:
    """Per distinct fact ``(s, p, o)``: domain ``(p, s)``, range ``(p, o)`` and
    the assertion itself."""
    f = facts.select("s", "p", "o").distinct()
    return expand(
        f,
        axiom("ObjectPropertyDomain", None, F.col("p"), F.col("s")),
        axiom("ObjectPropertyRange", None, F.col("p"), F.col("o")),
        axiom("ObjectPropertyAssertion", F.col("s"), F.col("p"), F.col("o")),
    )


def recommendation_graph(recs: DataFrame, catalog: DataFrame, genres: DataFrame) -> DataFrame:
    """Users, recommended drugs, drug ids and genres as individuals and links.

    ``recs(user_id, drug_id)``; drugs missing from the catalog are skipped.
    """
    by_drug = genres.groupBy("drug_id").agg(F.collect_set("genre").alias("genres"))
    drugs = catalog.select("drug_id", entity_name(F.col("name")).alias("e")).join(by_drug, "drug_id", "left")
    e, i, g = F.col("e"), F.col("drug_id").cast("string"), F.col("genre")
    recommended = drugs.join(recs.select("drug_id").distinct(), "drug_id", "left_semi")
    per_drug = expand(
        recommended,
        axiom("ClassAssertion", e, None, "Drug"),
        axiom("ClassAssertion", i, None, "DrugID"),
        axiom("ObjectPropertyAssertion", e, "hasID", i),
    )
    per_genre = expand(
        recommended.select("e", F.explode("genres").alias("genre")),
        axiom("ClassAssertion", g, None, "Genre"),
        axiom("ObjectPropertyAssertion", e, "hasGenre", g),
    )
    # A set for each user makes their axioms distinct, and no other user or drug has the same.
    mine = recs.select("user_id", "drug_id").join(drugs, "drug_id").groupBy("user_id")
    mine = mine.agg(F.collect_set(F.struct("e")).alias("drugs"), F.array_distinct(F.flatten(F.collect_set("genres"))).alias("genres"))
    u = F.concat(F.lit("User_"), F.col("user_id").cast("string"))
    links = F.concat(
        F.array(axiom("ClassAssertion", u, None, "User")),
        F.transform("drugs", lambda d: axiom("ObjectPropertyAssertion", u, "hasRecommendedDrug", d["e"])),
        F.transform("genres", lambda genre: axiom("ObjectPropertyAssertion", u, "hasRecommendedGenre", genre)),
    )
    return mine.select(F.inline(links)).unionByName(per_drug).unionByName(per_genre)


def topic_words(topics: DataFrame) -> DataFrame:
    """``(name, word, category)``: the distinct words of each topic's ``text`` and the
    individual that stands for the topic; ``topic`` counts from 0, names from 1."""
    name = F.concat(F.lit("Topic"), (F.col("topic") + 1).cast("string")).alias("name")
    words = topics.select(name, F.explode(F.split("text", " ")).alias("word"), "category")
    return words.filter(F.col("word") != "").distinct()


def topic_links(words: DataFrame) -> DataFrame:
    """``hasTopic`` links from the words of ``topic_words`` to their topics, with the
    property's domain and range axioms. A topic without words gives none."""
    return property_axioms(words.select(F.col("word").alias("s"), F.lit("hasTopic").alias("p"), F.col("name").alias("o"))).distinct()


def topic_graph(topics: DataFrame) -> DataFrame:
    """``topics(topic, text, category)``: individuals of ``Topic``, linked to by
    each of their top words, each word asserted in the topic's predicted class."""
    name = F.concat(F.lit("Topic"), (F.col("topic") + 1).cast("string"))
    words = topic_words(topics)
    own = expand(topics.select("topic"), axiom("ClassAssertion", name, None, "Topic"))
    classes = expand(words, axiom("ClassAssertion", F.col("word"), None, F.col("category")))
    return own.unionByName(classes).unionByName(topic_links(words)).distinct()


def merge_axioms(*sets: DataFrame) -> DataFrame:
    """Set union of axiom tables (nulls equal, members compared in order)."""
    out = sets[0].select(*AXIOM_COLUMNS)
    for s in sets[1:]:
        out = out.unionByName(s.select(*AXIOM_COLUMNS))
    return out.distinct()


def declared_entities(axioms: DataFrame) -> DataFrame:
    """``Declaration(name, type)`` for every class, property and individual used."""
    k, s, p, o = F.col("kind"), F.col("subject"), F.col("property"), F.col("object")

    def use(name: Column, typ: str) -> Column:
        return F.struct(name.alias("name"), F.lit(typ).alias("type"))

    uses = F.array(
        F.when(k == "SubClassOf", use(s, "Class")),
        F.when(k == "SubClassOf", use(o, "Class")),
        F.when(k.isin("ClassAssertion", "ObjectPropertyDomain", "ObjectPropertyRange", "DataPropertyDomain"), use(o, "Class")),
        F.when(k.isin(*OBJECT_PROPERTY_KINDS) | ((k == "SubClassOf") & p.isNotNull()), use(p, "ObjectProperty")),
        F.when(k.isin("InverseObjectProperties", "SubObjectPropertyOf"), use(o, "ObjectProperty")),
        F.when(k.isin(*DATA_PROPERTY_KINDS), use(p, "DataProperty")),
        F.when(k == "ClassAssertion", use(s, "NamedIndividual")),
        F.when(k == "ObjectPropertyAssertion", use(s, "NamedIndividual")),
        F.when(k == "ObjectPropertyAssertion", use(o, "NamedIndividual")),
        F.when(k == "Declaration", F.struct(s.alias("name"), o.alias("type"))),
    )
    member_uses = F.when(
        k == "DisjointClasses", F.transform("members", lambda m: use(m, "Class"))
    ).otherwise(F.array().cast("array<struct<name:string,type:string>>"))
    found = axioms.select(F.explode(F.concat(uses, member_uses)).alias("u")).filter(
        F.col("u").isNotNull() & F.col("u.name").isNotNull()
    )
    names = found.select("u.name", "u.type").distinct()
    return names.select(F.inline(F.array(axiom("Declaration", F.col("name"), None, F.col("type")))))


# -- OWL/XML ---------------------------------------------------------------------

OWL_NS = "http://www.w3.org/2002/07/owl#"
# Standard namespace prefixes declared by every OWL/XML document.
PREFIXES = (
    ("owl", "http://www.w3.org/2002/07/owl#"),
    ("rdf", "http://www.w3.org/1999/02/22-rdf-syntax-ns#"),
    ("xml", "http://www.w3.org/XML/1998/namespace"),
    ("xsd", "http://www.w3.org/2001/XMLSchema#"),
    ("rdfs", "http://www.w3.org/2000/01/rdf-schema#"),
)
PLAIN_LITERAL = "http://www.w3.org/1999/02/22-rdf-syntax-ns#PlainLiteral"
_ABBREVIATED = r"^(owl|rdf|rdfs|xsd|xml):[A-Za-z][A-Za-z0-9_]*$"


def _escape(text: Column) -> Column:
    return F.regexp_replace(
        F.regexp_replace(F.regexp_replace(F.regexp_replace(text, "&", "&amp;"), "<", "&lt;"), ">", "&gt;"),
        '"',
        "&quot;",
    )


def _fragment(name: Column) -> Column:
    """Percent-encoded name: spaces become %20, reserved characters %XX."""
    return F.regexp_replace(F.url_encode(name), r"\+", "%20")


def _entity(tag: str, name: Column) -> Column:
    """``<tag IRI="#name"/>``, or ``abbreviatedIRI`` for prefixed names."""
    abbreviated = F.concat(F.lit(f'<{tag} abbreviatedIRI="'), _escape(name), F.lit('"/>'))
    full = F.concat(F.lit(f'<{tag} IRI="#'), _fragment(name), F.lit('"/>'))
    return F.when(name.rlike(_ABBREVIATED), abbreviated).otherwise(full)


def _wrap(kind: str, *parts: Column) -> Column:
    return F.concat(F.lit(f"<{kind}>"), *parts, F.lit(f"</{kind}>"))


def axiom_xml() -> Column:
    """The OWL/XML element of each axiom row."""
    k, s, p, o = F.col("kind"), F.col("subject"), F.col("property"), F.col("object")
    decl = _wrap("Declaration", F.coalesce(
        F.when(o == "Class", _entity("Class", s)),
        F.when(o == "ObjectProperty", _entity("ObjectProperty", s)),
        F.when(o == "DataProperty", _entity("DataProperty", s)),
        F.when(o == "NamedIndividual", _entity("NamedIndividual", s)),
        F.when(o == "AnnotationProperty", _entity("AnnotationProperty", s)),
        F.when(o == "Datatype", _entity("Datatype", s)),
        _entity("Class", s),
    ))
    members = F.array_join(F.transform(F.col("members"), lambda m: _entity("Class", m)), "")
    literal = F.concat(
        F.lit("<Literal"),
        F.coalesce(F.concat(F.lit(' xml:lang="'), _escape(F.col("lang")), F.lit('"')), F.lit("")),
        F.lit(f' datatypeIRI="{PLAIN_LITERAL}">'),
        _escape(o),
        F.lit("</Literal>"),
    )
    return (
        F.when(k == "Declaration", decl)
        .when((k == "SubClassOf") & p.isNull(), _wrap("SubClassOf", _entity("Class", s), _entity("Class", o)))
        .when(
            k == "SubClassOf",
            _wrap(
                "SubClassOf",
                _entity("Class", s),
                _wrap("ObjectSomeValuesFrom", _entity("ObjectProperty", p), _entity("Class", o)),
            ),
        )
        .when(k == "DisjointClasses", _wrap("DisjointClasses", members))
        .when(k == "ClassAssertion", _wrap("ClassAssertion", _entity("Class", o), _entity("NamedIndividual", s)))
        .when(
            k == "ObjectPropertyAssertion",
            _wrap(
                "ObjectPropertyAssertion",
                _entity("ObjectProperty", p),
                _entity("NamedIndividual", s),
                _entity("NamedIndividual", o),
            ),
        )
        .when(k.isin("ObjectPropertyDomain", "ObjectPropertyRange"),
              F.concat(F.lit("<"), k, F.lit(">"), _entity("ObjectProperty", p), _entity("Class", o), F.lit("</"), k, F.lit(">")))
        .when(k.isin("InverseObjectProperties", "SubObjectPropertyOf"),
              F.concat(F.lit("<"), k, F.lit(">"), _entity("ObjectProperty", p), _entity("ObjectProperty", o), F.lit("</"), k, F.lit(">")))
        .when(k.isin("FunctionalObjectProperty", "TransitiveObjectProperty"),
              F.concat(F.lit("<"), k, F.lit(">"), _entity("ObjectProperty", p), F.lit("</"), k, F.lit(">")))
        .when(k == "DataPropertyDomain", _wrap("DataPropertyDomain", _entity("DataProperty", p), _entity("Class", o)))
        .when(k == "DataPropertyRange", _wrap("DataPropertyRange", _entity("DataProperty", p), _entity("Datatype", o)))
        .when(
            k == "AnnotationAssertion",
            _wrap(
                "AnnotationAssertion",
                _entity("AnnotationProperty", p),
                F.concat(F.lit("<IRI>#"), _fragment(s), F.lit("</IRI>")),
                literal,
            ),
        )
    )


def document_header(iri: str) -> str:
    prefixes = "".join(f'\n    <Prefix name="{n}" IRI="{u}"/>' for n, u in PREFIXES)
    ns = " ".join(f'xmlns:{n}="{u}"' for n, u in PREFIXES if n != "owl")
    return (
        '<?xml version="1.0"?>\n'
        f'<Ontology xmlns="{OWL_NS}" xml:base="{iri}" {ns} ontologyIRI="{iri}">\n'
        f'    <Prefix name="" IRI="{iri}#"/>{prefixes}'
    )


def write_owl_xml(axioms: DataFrame, iri: str, path: str, axioms_per_shard: int = 200_000) -> DataFrame:
    """Write the axioms as OWL/XML documents under ``path/shard=<n>/``.

    Axioms are hash-partitioned into bounded shards; each shard is written by
    one task as one complete document (header, sorted elements, footer), so
    no document is ever assembled in memory. Returns ``(shard, axioms)``.
    Axioms the writer does not know are rejected.
    """
    spark = axioms.sparkSession
    xml = axioms.select(*AXIOM_COLUMNS).withColumn("xml", axiom_xml())
    unknown = xml.filter(F.col("xml").isNull()).select("kind").limit(1).collect()
    if unknown:
        raise ValueError(f"cannot export axiom kind {unknown[0]['kind']!r}")
    total = xml.count()
    shards = max(1, -(-total // axioms_per_shard))
    body = xml.select(
        F.pmod(F.xxhash64(*AXIOM_COLUMNS), F.lit(shards)).cast("int").alias("shard"),
        F.lit(1).alias("ord"),
        F.concat(F.lit("    "), F.col("xml")).alias("value"),
    )
    ids = spark.range(shards).select(F.col("id").cast("int").alias("shard"))
    header = ids.select("shard", F.lit(0).alias("ord"), F.lit(document_header(iri)).alias("value"))
    footer = ids.select("shard", F.lit(2).alias("ord"), F.lit("</Ontology>").alias("value"))
    lines = header.unionByName(body).unionByName(footer)
    (
        lines.repartition(shards, "shard")
        .sortWithinPartitions("shard", "ord", "value")
        .select("shard", "value")
        .write.mode("overwrite")
        .partitionBy("shard")
        .text(path)
    )
    return body.groupBy("shard").agg(F.count(F.lit(1)).alias("axioms"))


def read_owl_shards(spark: SparkSession, path: str) -> DataFrame:
    """``(shard, document)``: each written shard as one string."""
    docs = spark.read.text(path, wholetext=True)
    return docs.select(F.col("shard").cast("int"), F.col("value").alias("document"))
