"""Run one named job over a folder of tables and write its result.

    python -m streamlens <module>.<job> <data_dir> <output_path> [--format parquet]

``<module>`` is one of the modules in ``streamlens.plans`` (``sensors``,
``lines``, ``logins``, ``orders``, ``visits``, ``words``, ``workers``,
``names``) and ``<job>`` a function in it taking ``(spark, data_dir)``.
"""

from __future__ import annotations

import argparse
import importlib

from streamlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="streamlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<job>, for example sensors.temp_jump_alarms")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--mode", default="errorifexists")
    args = parser.parse_args(argv)
    module_name, _, job_name = args.job.partition(".")
    module = importlib.import_module(f"streamlens.plans.{module_name}")
    job = getattr(module, job_name)
    spark = build_session()
    job(spark, args.data_dir).write.mode(args.mode).format(args.format).save(args.output)


if __name__ == "__main__":
    main()
