"""Entry point for ``python -m assayloom.llm REPORT FOLDER [options]``."""

from assayloom.cli import main
from assayloom.llm import queries

REPORTS = (
    queries.quality_report,
    queries.toxicity_report,
    queries.personal_data_report,
    queries.license_report,
    queries.contamination_report,
    queries.near_duplicate_report,
    queries.repeat_report,
    queries.sampled_pieces,
    queries.token_file_report,
)

if __name__ == "__main__":
    raise SystemExit(main(jobs={report.__name__: report for report in REPORTS}))
