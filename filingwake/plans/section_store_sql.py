"""DuckDB SQL equivalents of the `section_store` plans, fully recomputed from all filings and quotes."""

from filingwake.functions.sections import SECTIONS
from filingwake.plans.ingest_sql import REPORT_KEY
from filingwake.plans.priced_store_sql import FILINGS_WITH_TARGETS_AFTER_LOADS
from filingwake.plans.prices_sql import CLOSE_COLUMNS, TARGET_COLUMNS
from filingwake.plans.text_sql import section_text, word_count

SECTIONS_AFTER_LOADS = f"""
SELECT {REPORT_KEY}, file_path,
       {", ".join(f"{section.name}, {word_count(section.name)} AS {section.name}_length" for section in SECTIONS)},
       {CLOSE_COLUMNS}, {TARGET_COLUMNS}
FROM (SELECT *, {", ".join(f"{section_text(section)} AS {section.name}" for section in SECTIONS)}
      FROM ({FILINGS_WITH_TARGETS_AFTER_LOADS}) WHERE close_day_before IS NOT NULL)"""
