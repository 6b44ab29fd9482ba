"""Invoice-platform jobs built from the operators.

Each job is a function ``(spark, tables_folder) -> DataFrame`` over the
platform's tables (invoices, invoice_items, item_taxes, companies,
company_updates, products, state_rates, file_lines, dead_letters, step_runs,
budget_sheet), stored as ``<table>.parquet`` in one folder.  Modules group the
jobs by kind: filters, columns, joins, aggregates, reshaping, routing,
ordering, reports, uploads, loads and operations.  Where one SQL statement
states a job's result, it sits beside the job as a constant for tests.
"""
