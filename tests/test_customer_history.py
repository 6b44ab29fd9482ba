"""Customer masters, state changes, values at issue, busy slots, settlement and open orders on small tables written here."""

import datetime as dt

from rivulet.plans.capacity import execution_peak_concurrency
from rivulet.plans.customers import company_master_resolution, company_state_changes, invoice_customer_at_issue
from rivulet.plans.demand import ordered_vs_invoiced
from rivulet.plans.settlement import icms_monthly_settlement

COMPANIES = "company_id long, cnpj string, legal_name string, city string, state string, segment string, credit_limit double"
UPDATES = ("change_id long, company_id long, state string, segment string, credit_limit double, "
           "changed_at timestamp_ntz, received_at timestamp_ntz")
INVOICES = "invoice_id long, company_id long, issued_at timestamp_ntz"


def at(day, hour=0, minute=0, month=1):
    return dt.datetime(2024, month, day, hour, minute)


def test_businesses_are_joined_by_tax_id_name_and_chains(spark, tables):
    folder = tables(companies=(COMPANIES, [
        (9, "12.345.678/0001-90", "Alfa", "X", "SP", None, None),
        (3, " 12345678000190 ", "Padaria São João Ltda.", "Belém", "PA", None, None),
        (5, None, "PADARIA  SAO JOAO LTDA", "Belém", " pa", None, None),
        (7, "99", "Padaria São João Ltda", "BELEM", "Pa", None, None),
        (8, "9-9", "Other", None, "PA", None, None),
        (1, "99 ", "Third", "Y", None, None, None),
        (20, None, "Padaria São João Ltda.", None, "PA", None, None),
        (21, "", "...", "Belém", "PA", None, None),
        (22, "-", "...", "Belém", "PA", None, None),
        (23, None, None, None, None, None, None)]))
    out = {r["company_id"]: (r["master_id"], r["registrations"]) for r in company_master_resolution(spark, folder).collect()}
    assert out == {i: (1, 6) for i in (9, 3, 5, 7, 8, 1)} | {i: (i, 1) for i in (20, 21, 22, 23)}


def test_a_long_chain_and_a_dominant_business(spark, tables):
    chain = [(i, f"t{i // 2}"[1:], f"n{(i + 1) // 2}", "C", "SP", None, None) for i in range(2, 302)]
    dominant = [(i, "777777", None, None, None, None, None) for i in range(1000, 1600)]
    out = company_master_resolution(spark, tables(companies=(COMPANIES, chain + dominant))).collect()
    assert {(r["master_id"], r["registrations"]) for r in out} == {(2, 300), (1000, 600)}


def test_state_changes_follow_the_time_of_change(spark, tables):
    folder = tables(
        companies=(COMPANIES, [(1, None, None, None, "sp ", None, None), (2, None, None, None, " ", None, None)]),
        company_updates=(UPDATES, [
            (10, 1, "SP", None, None, at(2), at(2)),
            (11, 1, "rj", None, None, at(5), at(5)), (11, 1, "rj", None, None, at(5), at(5)),
            (12, 1, "MG", None, None, at(3), at(30)),
            (13, 1, None, None, None, at(6), at(6)), (14, 1, "  ", None, None, at(7), at(7)),
            (15, 1, "RJ ", None, None, at(8), at(8)),
            (17, 1, "BA", None, None, at(9), at(10)), (16, 1, "PE", None, None, at(9), at(10)), (18, 1, "CE", None, None, at(9), at(9)),
            (20, 2, "PR", None, None, at(1), at(1)), (21, 2, "SC", None, None, at(1, 5), at(1, 5)),
            (30, 3, "AM", None, None, at(1), at(1)), (31, 3, "AM", None, None, at(2), at(2))]))
    out = sorted((r["company_id"], r["changed_at"], r["change_id"], r["previous_state"], r["new_state"])
                 for r in company_state_changes(spark, folder).collect())
    assert [(c, i, p, n) for c, _, i, p, n in out if c != 1] == [(2, 21, "PR", "SC")]
    assert {(i, p, n) for c, _, i, p, n in out if c == 1} == {
        (12, "SP", "MG"), (11, "MG", "RJ"), (18, "RJ", "CE"), (16, "CE", "PE"), (17, "PE", "BA")}


def test_invoices_show_the_customer_as_it_stood(spark, tables):
    folder = tables(
        companies=(COMPANIES, [(1, None, None, None, " sp", " food ", 5.0), (2, None, None, None, "MG", None, None)]),
        company_updates=(UPDATES, [
            (10, 1, "rj ", " ", None, at(5), at(6)), (10, 1, "rj ", " ", None, at(5), at(6)),
            (11, 1, None, "toys", 7.0, at(10, 12), at(25)),
            (12, 1, "BA", None, 0.0, at(20), at(20)), (13, 1, "PE", None, None, at(20), at(21)), (14, 1, "CE", None, None, at(20), at(21)),
            (20, 3, "AC", None, None, at(2), at(2))]),
        invoices=(INVOICES, [
            (1, 1, at(4)), (2, 1, at(5)), (3, 1, at(10, 11)), (4, 1, at(10, 12)), (5, 1, at(15)), (6, 1, at(20)), (7, 1, at(28, month=3)),
            (8, 2, at(9)), (9, 3, at(1)), (10, 3, at(3)), (11, 99, at(3)), (12, None, at(3))]))
    out = {r["invoice_id"]: tuple(r)[3:] for r in invoice_customer_at_issue(spark, folder).collect()}
    assert out == {
        1: ("SP", "food", 5.0), 2: ("RJ", "food", 5.0), 3: ("RJ", "food", 5.0), 4: ("RJ", "toys", 7.0), 5: ("RJ", "toys", 7.0),
        6: ("CE", "toys", 0.0), 7: ("CE", "toys", 0.0), 8: ("MG", None, None), 9: (None, None, None), 10: ("AC", None, None),
        11: (None, None, None), 12: (None, None, None)}


STEPS = "execution_id long, started_at timestamp_ntz, completed_at timestamp_ntz"


def test_slots_over_midnight_and_executions_that_touch(spark, tables):
    folder = tables(step_runs=(STEPS, [
        (1, at(1, 22), at(1, 23)), (1, at(3, 1), at(3, 2)), (1, None, None),
        (2, at(3, 2), at(3, 4)), (3, at(3, 3), at(3, 3)), (4, None, at(3, 5)), (5, at(3, 5), None), (6, at(3, 9), at(3, 8)),
        (7, at(5, 12), at(6)), (8, at(5, 12), at(5, 13)), (9, at(8), at(8, 0, 30))]))
    out = {r["day"].day: (r["peak_running"], r["saturated_seconds"]) for r in execution_peak_concurrency(spark, folder, slots=2).collect()}
    assert out == {1: (1, 0.0), 2: (1, 0.0), 3: (1, 0.0), 5: (2, 3600.0), 8: (1, 0.0)}
    out = execution_peak_concurrency(spark, folder, slots=1).collect()
    assert {r["day"].day: r["saturated_seconds"] for r in out} == {1: 7200.0, 2: 86400.0, 3: 14400.0, 5: 43200.0, 8: 1800.0}
    assert execution_peak_concurrency(spark, tables(step_runs=(STEPS, []))).collect() == []


def test_credit_is_carried_over_months_without_lines(spark, tables):
    folder = tables(
        invoices=("invoice_id long, branch_code string, issued_at timestamp_ntz, status string",
                  [(m, "F01", at(15, month=m), " autorizada") for m in (1, 2, 5, 6)]
                  + [(20, "F02", at(31, 23), "AUTORIZADA"), (21, "F02", at(1, month=3), "CANCELADA"), (22, "F02", at(1), None)]),
        invoice_items=("item_id long, invoice_id long, cfop string",
                       [(1, 1, "5102"), (2, 1, "1102"), (3, 2, "2102"), (4, 5, "6102"), (5, 6, "7102"), (6, 6, "3102"), (6, 6, "3102"),
                        (7, 6, "4102"), (8, 6, None), (9, 20, "5102"), (10, 21, "5102"), (11, 22, "5102"), (12, 999, "5102")]),
        item_taxes=("tax_id long, item_id long, tax_kind string, amount double",
                    [(1, 1, "ICMS", 100.0), (2, 2, "icms ", 130.005), (3, 3, "ICMS", 20.0), (4, 4, "ICMS", 30.0), (5, 5, "ICMS", 50.0),
                     (6, 6, "ICMS", 5.5), (7, 7, "ICMS", 9.0), (8, 8, "ICMS", 9.0), (9, 5, "IPI", 9.0), (10, 9, "ICMS", 1.5),
                     (11, 10, "ICMS", 9.0), (12, 11, "ICMS", 9.0), (13, 12, "ICMS", 9.0), (14, 12345, "ICMS", 9.0)]))
    out = sorted(tuple(r) for r in icms_monthly_settlement(spark, folder).collect())
    assert [(b, m.month, *values) for b, m, *values in out] == [
        ("F01", 1, 100.0, 130.01, 0.0, 0.0, 30.01), ("F01", 2, 0.0, 20.0, 30.01, 0.0, 50.01), ("F01", 3, 0.0, 0.0, 50.01, 0.0, 50.01),
        ("F01", 4, 0.0, 0.0, 50.01, 0.0, 50.01), ("F01", 5, 30.0, 0.0, 50.01, 0.0, 20.01), ("F01", 6, 50.0, 5.5, 20.01, 24.49, 0.0),
        ("F02", 1, 1.5, 0.0, 0.0, 1.5, 0.0)]


def test_open_orders_leave_out_rejected_and_repeated_files(spark, tables):
    header = "codigo;descricao;quantidade;valor_unitario;data_emissao;cnpj_cliente"
    files = {1: [header, "p1 ;x;2,5;1;2024-03-05;1", "P1;x;1;1;2024-03-31;1", ";x;7;1;2024-03-05;1", "P1;x;7;1;2024-02-31;1", "P9;x;abc;1;05/04/2024;1"],
             2: [header.replace("valor_unitario", "valor"), "P1;x;100;1;2024-03-05;1"]}
    files[3] = files[1]
    lines = [(upload, "b.csv" if upload == 2 else "a.csv", place, line, at(upload)) for upload, rows in files.items()
             for place, line in enumerate(rows, 1)]
    folder = tables(
        file_lines=("upload_id long, file_name string, line_no long, line string, received_at timestamp_ntz", lines),
        invoices=("invoice_id long, issued_at timestamp_ntz, status string", [(1, at(9, month=3), "Autorizada "), (2, at(9, month=3), "CANCELADA")]),
        invoice_items=("item_id long, invoice_id long, product_code string, quantity string",
                       [(1, 1, " P1", "1e1"), (1, 1, " P1", "1e1"), (2, 1, "p1", "2,5"), (3, 2, "P1", "9"), (4, 1, None, "9"), (5, 1, "P2", " 4 ")]),
        products=("product_code string, description string", [("P1", "One")]))
    out = {(r["product"], r["month"].month): tuple(r)[2:] for r in ordered_vs_invoiced(spark, folder).collect()}
    assert out == {("P1", 3): ("One", 3.5, 10.0, -6.5), ("P9", 4): (None, 0.0, 0.0, 0.0), ("P2", 3): (None, 0.0, 4.0, -4.0)}
