"""SparkSession setup for the CLI. The master is set by ``spark-submit``."""

from pyspark.sql import SparkSession

from tickloom.settings import Settings


def session_options(settings: Settings | None = None) -> dict[str, str]:
    options = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Capturing the call site of every column expression takes longer than processing a small batch.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Spark re-renders the plan on every AQE update, even with the UI disabled.
        "spark.sql.ui.explainMode": "simple",
        # Cache the generated code for all stages of a batch so the next batch can reuse it.
        "spark.sql.codegen.cache.maxEntries": "1000",
        # Streaming produces many small files: pack more into each task and allow smaller splits for small inputs.
        "spark.sql.files.openCostInBytes": "1m",
        # Optimize skewed joins even if this adds a shuffle downstream.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }
    if settings is None:
        return options
    if settings.packages:
        options["spark.jars.packages"] = ",".join(settings.packages)
    if settings.storage_endpoint:
        options |= {
            "spark.hadoop.fs.s3a.endpoint": settings.storage_endpoint,
            "spark.hadoop.fs.s3a.path.style.access": "true",
        }
        if settings.storage_endpoint.startswith("http:"):
            options["spark.hadoop.fs.s3a.connection.ssl.enabled"] = "false"
    if settings.storage_access_key and settings.storage_secret_key:
        options |= {
            "spark.hadoop.fs.s3a.access.key": settings.storage_access_key,
            "spark.hadoop.fs.s3a.secret.key": settings.storage_secret_key,
        }
    if settings.table_format == "delta":
        options |= {
            "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
            "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
        }
    if settings.metastore_uri:
        options |= {
            "spark.sql.catalogImplementation": "hive",
            "spark.hadoop.hive.metastore.uris": settings.metastore_uri,
        }
    return options


def build_session(job_name: str, settings: Settings | None = None) -> SparkSession:
    return (
        SparkSession.builder.appName(f"tickloom {job_name}")
        .config(map=session_options(settings))
        .getOrCreate()
    )
