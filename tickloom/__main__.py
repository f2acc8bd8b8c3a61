"""Entry point for ``python -m tickloom`` and for ``spark-submit``."""

import logging
import signal

from pyspark.sql import SparkSession

from tickloom import cli


def main() -> None:
    """Run a CLI command, always stopping its streaming queries and the Spark session on exit."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    signal.signal(signal.SIGTERM, signal.default_int_handler)
    try:
        cli.main()
    except KeyboardInterrupt:
        raise SystemExit("tickloom: stopped") from None
    finally:
        if spark := SparkSession.getActiveSession():
            spark.stop()


if __name__ == "__main__":
    main()
