"""Cluster vulnerability aliases, developer identities and repository forks using connected components."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flawtrail.functions.ids import is_cve
from flawtrail.functions.paths import is_index_file
from flawtrail.graph.components import connected_components, with_root
from flawtrail.operators.exploits import get_current_listings
from flawtrail.operators.mining import COMMIT_KEY
from flawtrail.operators.skew import first_per_key, join_skewed
from flawtrail.storage import materialize


def alias_clusters(found: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Cluster IDs for the same vulnerability. The canonical ID is the smallest CVE, or else the smallest member.

    IDs are linked when they co-occur in a message, file change or current module that mentions at most one CVE. Index
    files create no links. Each such group comes from one input row and is linked to its smallest member, not pairwise.
    """
    commit_mentions = found.select(
        F.col("hash").alias("owner"),
        F.col("fpath").alias("part"),
        ~is_index_file("fpath"),
        "reference",
    )
    module_mentions = get_current_listings(catalogs).selectExpr(
        "concat('source ', repo_id)", "module_key", "true", "reference"
    )
    source_window = Window.partitionBy("owner", "part")
    is_linkable = F.col("may_link") & (
        F.count_if(is_cve("reference")).over(source_window) <= 1
    )
    edges = materialize(
        commit_mentions.union(module_mentions)
        .toDF("owner", "part", "may_link", "reference")
        .distinct()
        .select(
            "reference",
            F.when(is_linkable, F.min("reference").over(source_window)).alias(
                "partner"
            ),
        )
        .distinct()
    )
    members = with_root(
        edges.select("reference").distinct(), connected_components(edges), "reference"
    )
    clusters = first_per_key(
        members.selectExpr("root", "reference AS canonical"),
        ["root"],
        [~is_cve("canonical"), "canonical"],
        cluster_size=F.count("*"),
        cve_count=F.count_if(is_cve("canonical")),
    )
    return join_skewed(members, clusters, ["root"]).drop("root")


def resolve_developer_identities(commits: DataFrame) -> DataFrame:
    """Resolve (name, email) identities that share a name or an email (case-insensitive) to a single person.

    Names and emails are the nodes and each identity is one edge, so common names do not cause a quadratic blowup.
    """
    identities = materialize(
        commits.selectExpr("inline(array(author, committer))")
        .selectExpr(
            *(
                f"coalesce(lower(trim({field})), '') AS {field}"
                for field in ("name", "email")
            )
        )
        .filter("name <> '' OR email <> ''")
        .distinct()
    )
    name_node = "concat('name ', nullif(name, ''))"
    email_node = "concat('email ', nullif(email, ''))"
    roots = connected_components(identities.selectExpr(name_node, email_node))
    members = with_root(
        identities.selectExpr("*", f"coalesce({email_node}, {name_node}) AS node"),
        roots,
        "node",
    )
    persons = first_per_key(
        members.selectExpr("root", "name AS person_name", "email AS person_email"),
        ["root"],
        [F.expr("person_email = ''"), "person_email", "person_name"],
        identities=F.count("*"),
    )
    return join_skewed(members, persons, ["root"]).drop("node", "root")


def _assign_repo_families(commits: DataFrame) -> DataFrame:
    """Return each repository's ``shared_commits`` count, and the ID and size of the family connected by them."""
    repo_commits = materialize(commits.select(*COMMIT_KEY).distinct())
    hash_counts = repo_commits.groupBy("hash").agg(
        F.min("repo_id").alias("relative"), F.count("*").alias("holders")
    )
    edges = materialize(
        join_skewed(repo_commits, hash_counts.filter("holders > 1"), ["hash"], "left")
        .groupBy("repo_id", "relative")
        .count()
    )
    repos = edges.groupBy("repo_id").agg(
        F.expr("sum(if(relative IS NULL, 0, count)) AS shared_commits")
    )
    roots = connected_components(edges.select("repo_id", "relative"))
    members = with_root(repos, roots, "repo_id").withColumnRenamed("root", "family_id")
    family_sizes = members.groupBy("family_id").agg(F.count("*").alias("family_size"))
    return materialize(join_skewed(members, family_sizes, ["family_id"]))


def family_references(found: DataFrame, commits: DataFrame) -> DataFrame:
    """Count the members with and without each ID per family: a linear-size summary of the ``fork_families`` gaps."""
    repo_references = join_skewed(
        found.select("repo_id", "reference").distinct(),
        _assign_repo_families(commits),
        ["repo_id"],
    )
    repo_counts = repo_references.groupBy("family_id", "reference", "family_size").agg(
        F.count("*").alias("holders")
    )
    return repo_counts.withColumn("lacking", F.expr("family_size - holders"))


def fork_families(found: DataFrame, commits: DataFrame) -> DataFrame:
    """Group repositories that share commits into families, and list the IDs each lacks that another member has."""
    members = _assign_repo_families(commits)
    missing_ids = _find_missing_ids(
        found, members.filter("family_size > 1").drop("shared_commits")
    )
    return members.join(missing_ids, "repo_id", "left").selectExpr(
        "repo_id",
        "family_id",
        "family_size",
        "shared_commits",
        "coalesce(missing_ids, array()) AS missing_ids",
    )


def _find_missing_ids(found: DataFrame, members: DataFrame) -> DataFrame:
    """Find the IDs missing from each member. IDs shared by the whole family are filtered out before the join."""
    repo_references = materialize(
        join_skewed(
            found.select("repo_id", "reference").distinct(), members, ["repo_id"]
        )
    )
    partial_coverage = (
        repo_references.groupBy("family_id", "family_size", "reference")
        .count()
        .filter("count < family_size")
    )
    expected = join_skewed(
        partial_coverage.select("family_id", "reference"),
        members.drop("family_size"),
        ["family_id"],
    )
    missing = expected.join(repo_references, ["repo_id", "reference"], "left_anti")
    return missing.groupBy("repo_id").agg(
        F.sort_array(F.collect_list("reference")).alias("missing_ids")
    )
