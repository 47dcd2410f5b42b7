"""What an axiom table implies: memberships of broader classes, and further links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusloom.config import checkpointed
from corpusloom.operators.graph import least_hops


def memberships(axioms: DataFrame) -> DataFrame:
    """``(individual, class)``: every class an individual is asserted in, and all above these.

    Classes are linked by ``SubClassOf`` axioms without a property. The hierarchy
    alone is closed, which is small beside the individuals.
    """
    stated = axioms.filter("kind = 'ClassAssertion' and subject is not null and object is not null")
    stated = stated.select(F.col("subject").alias("individual"), F.col("object").alias("class"))
    below = axioms.filter("kind = 'SubClassOf' and property is null and subject is not null and object is not null")
    above = least_hops(below.select(F.col("subject").alias("src"), F.col("object").alias("dst")))
    higher = stated.join(above, F.col("class") == F.col("src")).select("individual", "dst")
    return stated.union(higher).distinct()


def contradictions(axioms: DataFrame) -> DataFrame:
    """``(individual, class_a, class_b)``: individuals of two disjoint classes, ``class_a < class_b``."""
    pairs = axioms.filter("kind = 'DisjointClasses'").select("members", F.explode("members").alias("class_a"))
    pairs = pairs.select("class_a", F.explode("members").alias("class_b")).filter("class_a < class_b").distinct()
    belongs = checkpointed(memberships(axioms))
    first = belongs.join(pairs, F.col("class") == F.col("class_a")).select("individual", "class_a", "class_b")
    return first.join(belongs.withColumnRenamed("class", "class_b"), ["individual", "class_b"]).select(
        "individual", "class_a", "class_b"
    )


def _implied_properties(axioms: DataFrame) -> DataFrame:
    """``(p, q, turned)``: a link by ``p`` gives one by ``q``, with its ends exchanged if ``turned``."""
    known = axioms.filter("property is not null and object is not null")
    sub = known.filter("kind = 'SubObjectPropertyOf'").select("property", "object", F.lit(False).alias("turns"))
    inverse = known.filter("kind = 'InverseObjectProperties'")
    steps = sub.union(inverse.select("property", "object", F.lit(True))).union(inverse.select("object", "property", F.lit(True)))
    # A property and its reverse are two nodes; each step leads from both.
    steps = steps.withColumn("turned", F.explode(F.array(F.lit(False), F.lit(True))))
    source = F.struct(F.col("property").alias("p"), F.col("turned").alias("t"))
    target = F.struct(F.col("object").alias("p"), (F.col("turned") != F.col("turns")).alias("t"))
    found = least_hops(steps.select(source.alias("src"), target.alias("dst")))
    return found.filter("not src.t").select(F.col("src.p").alias("p"), F.col("dst.p").alias("q"), F.col("dst.t").alias("turned"))


def implied_links(axioms: DataFrame) -> DataFrame:
    """``(subject, property, object)``: all links stated or implied by broader, inverse and transitive properties.

    Properties are closed once; links then grow until a round adds none. Each
    round closes the chains of all transitive properties.
    """
    stated = axioms.filter("kind = 'ObjectPropertyAssertion' and subject is not null and property is not null and object is not null")
    links = checkpointed(stated.select("subject", "property", "object").distinct())
    rules = checkpointed(_implied_properties(axioms))
    chained = axioms.filter("kind = 'TransitiveObjectProperty' and property is not null").select("property").distinct()
    before, after = -1, links.count()
    while before != after:
        s, o = F.col("subject"), F.col("object")
        more = links.join(rules, F.col("property") == F.col("p")).select(
            F.when(F.col("turned"), o).otherwise(s), "q", F.when(F.col("turned"), s).otherwise(o)
        )
        links = checkpointed(links.union(more).distinct())
        ends = [F.struct("property", F.col(c).alias("end")).alias(name) for c, name in (("subject", "src"), ("object", "dst"))]
        chains = least_hops(links.join(chained, "property", "left_semi").select(*ends))
        links = checkpointed(links.union(chains.select("src.end", "src.property", "dst.end")).distinct())
        before, after = after, links.count()
    return links


def inferences(axioms: DataFrame) -> DataFrame:
    """``(kind, subject, property, object)``: implied memberships and links that the axioms do not state."""
    columns = ["kind", "subject", "property", "object"]
    classes = memberships(axioms).select(F.lit("ClassAssertion"), "individual", F.lit(None).cast("string"), "class")
    found = classes.union(implied_links(axioms).select(F.lit("ObjectPropertyAssertion"), "subject", "property", "object")).toDF(*columns)
    same = [found[c].eqNullSafe(axioms[c]) if c == "property" else found[c] == axioms[c] for c in columns]
    stated = F.lit(True)
    for condition in same:
        stated = stated & condition
    return found.join(axioms, stated, "left_anti")
