"""Detect credentials and distinguish leaks from examples by how widely each value occurs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.evaluation import let
from tillroll.llm.documents import deduplicate_documents
from tillroll.llm.expressions import null_to_empty
from tillroll.scratch import materialize


@dataclass(frozen=True)
class SecretDetector:
    """A rule that extracts one kind of secret as ``group`` of each leftmost ``pattern`` match.

    Values that do not match ``value_pattern`` are dropped. Findings from a ``base`` detector
    are always reported; others are suppressed if classified as widely copied examples.
    """

    kind: str
    pattern: str
    group: int = 0
    value_pattern: str = ""
    base: bool = False


# Prefixes of well-known access token formats.
_TOKEN_PREFIX_PATTERN = "gh[pousr]_|glpat-|xox[abprs]-|sk[-_]|AIza|eyJ"
# Requires an uppercase letter and at least three digits.
_RANDOM_TOKEN_PATTERN = r"(?=.*[A-Z])(?:\D*+\d){3}"

DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        value_pattern="^.{8}",
        base=True,
    ),
    SecretDetector("access", r"AKIA[A-Z0-9]{12,}", base=True),
    SecretDetector("hex", r"[0-9a-f]{32,}", base=True),
    SecretDetector("url_password", r"://[^\s:/@]++:([^\s/@]{6,}+)@", group=1),
    SecretDetector(
        "opaque",
        r"[A-Za-z0-9+_-]{24,}",
        value_pattern=f"^(?:{_TOKEN_PREFIX_PATTERN}|{_RANDOM_TOKEN_PATTERN})",
    ),
)


def find_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    *,
    example_owners: int = 3,
    example_repositories: int = 10,
    detectors: tuple[SecretDetector, ...] = DETECTORS,
) -> DataFrame:
    """Return one row per finding, with the prevalence of its value across the corpus.

    The columns are ``doc_id``, ``kind``, ``detector`` (its index in ``detectors``), ``base``,
    ``start`` and ``end`` (code points, end exclusive), ``value_sha256``, the counts of
    distinct ``repositories`` and ``owners`` that hold the value, and a ``verdict``:

    - ``live``: a single owner has the value, in any number of repositories;
    - ``example``: at least ``example_owners`` owners have it, or multiple owners have it in at
      least ``example_repositories`` repositories;
    - ``shared``: all other cases.

    ``repository`` and ``owner`` name columns of ``docs``; nulls count as one repository or owner.
    Secret values are only output as hashes. Null or empty text produces no findings. Other
    irregular rows are handled according to the package's conventions.
    """
    texts = deduplicate_documents(docs, repository, owner).select(
        "doc_id",
        null_to_empty("text").alias("text"),
        F.xxhash64(repository, F.isnull(repository)).alias("repository"),
        F.xxhash64(owner, F.isnull(owner)).alias("owner"),
    )
    candidates = materialize(_candidates(texts, detectors))
    prevalence = materialize(
        candidates.select("value_sha256", "owner", "repository")
        .distinct()
        .groupBy("value_sha256", "owner")
        .count()
        .groupBy("value_sha256")
        .agg(F.sum("count").alias("repositories"), F.count("*").alias("owners"))
    )
    owner_count = F.col("owners")
    repository_count = F.col("repositories")
    verdict = (
        F.when(owner_count == 1, "live")
        .when(
            (owner_count >= example_owners)
            | (repository_count >= example_repositories),
            "example",
        )
        .otherwise("shared")
    )
    return (
        candidates.join(prevalence, "value_sha256")
        .select(
            "doc_id",
            F.lit([detector.kind for detector in detectors])[F.col("detector")].alias(
                "kind"
            ),
            "detector",
            F.lit([detector.base for detector in detectors])[F.col("detector")].alias(
                "base"
            ),
            *("start", "end", "value_sha256", "repositories", "owners"),
            verdict.alias("verdict"),
        )
        .filter("base OR verdict != 'example'")
    )


def _candidates(texts: DataFrame, detectors: tuple[SecretDetector, ...]) -> DataFrame:
    """Return candidate matches, with offsets from a running sum of gap and match lengths."""
    matches_by_detector = F.array(
        *(_find_matches(F.col("text"), detector) for detector in detectors)
    )
    end_offset = F.sum("advance").over(
        Window.partitionBy("doc_id", "detector").orderBy("number")
    )
    id_cols = ["doc_id", "repository", "owner"]
    return (
        texts.select(
            *id_cols, F.posexplode(matches_by_detector).alias("detector", "matches")
        )
        .select(*id_cols, "detector", F.posexplode("matches").alias("number", "match"))
        .select(*id_cols, "detector", "number", "match.*")
        .withColumn("end", end_offset)
        .filter("value_sha256 IS NOT NULL")
        .select(
            *id_cols,
            "detector",
            F.expr("`end` - length AS start"),
            "end",
            "value_sha256",
        )
    )


def _find_matches(text: Column, detector: SecretDetector) -> Column:
    def build_match_struct(match: Column, gap: Column) -> Column:
        value = F.regexp_extract(match, detector.pattern, detector.group)
        return F.struct(
            (F.length(gap) + F.length(match)).alias("advance"),
            F.length(match).alias("length"),
            F.when(value.rlike(detector.value_pattern), F.sha2(value, 256)).alias(
                "value_sha256"
            ),
        )

    def zip_with_gaps(matches: Column) -> Column:
        gaps = F.slice(F.split(text, detector.pattern), 1, F.size(matches))
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, gaps, build_match_struct)
        )

    return let(F.regexp_extract_all(text, F.lit(detector.pattern), 0), zip_with_gaps)
