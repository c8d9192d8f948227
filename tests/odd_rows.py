"""Edge-case rows appended to the provided tables. All data is synthetic, including the corrupted text."""

from __future__ import annotations

from tests.builders import (
    to_delimited_line,
    make_file_lines,
    make_model_loan,
    monthly,
    make_origination,
    update,
)

NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
NEXT_LINE = "\x85"

ORIGINATIONS = [
    make_origination(
        f"{NO_BREAK}X10Q10000001{WIDE_SPACE}",
        credit_score=f"{NO_BREAK}+0701{NEXT_LINE}",
        channel=WIDE_SPACE,
    ),
    make_origination(
        "X10Q10000002",
        orig_upb=".5",
        orig_interest_rate="4.0000000005",
        orig_dti="0999",
        mi_pct=" 999 ",
    ),
    make_origination(
        "X10Q10000003",
        orig_upb="1e5",
        orig_interest_rate="1000000000",
        orig_ltv="9" * 20,
        num_units="-0",
    ),
    make_origination(
        "X10Q10000004",
        credit_score="\N{ARABIC-INDIC DIGIT SEVEN}00",
        first_payment_date="000001",
    ),
    make_origination(
        "\N{GRINNING FACE}10Q10000005",
        orig_loan_term=None,
        maturity_date="999912",
        property_type="",
    ),
    make_origination("X99Q90000006", first_payment_date="199901"),
    make_origination("X00Q00000007", orig_interest_rate=None, orig_cltv="70"),
    make_origination("X1", credit_score="650"),
    # Three different loans share one ID, giving it conflicting labels, terms and rates.
    make_origination("X11Q20000008", orig_loan_term="180", orig_interest_rate="3.125"),
    make_origination(
        "X11Q20000008", first_payment_date="202601", orig_interest_rate="5.875"
    ),
    make_origination("X11Q20000008", orig_interest_rate="-1."),
    make_origination(None),
    make_origination(None),
    dict.fromkeys(make_origination(None)),
]

PERFORMANCE_RECORDS = [
    monthly(
        "X10Q10000001",
        f"201005{NO_BREAK}",
        age=f"{WIDE_SPACE}03",
        status="+3",
        servicer_name=f"Ωmega{NO_BREAK}",
    ),
    monthly(
        "X10Q10000001",
        "201005",
        age=3,
        status="3",
        borrower_assistance_status_code="F",
        servicer_name="Zeta",
    ),
    monthly(
        "X10Q10000002", "201202", age=24, status="4", delinquency_due_to_disaster="Y"
    ),
    monthly(
        "X10Q10000002", "201203", age=25, status="RA", current_actual_upb="1.0000000005"
    ),
    monthly(
        "X10Q10000003",
        None,
        age=0,
        status=None,
        zero_balance_code="09",
        servicer_name="Zeta",
    ),
    monthly("X10Q10000003", None, age=-1, status="", zero_balance_code="9"),
    monthly(
        "X11Q20000008",
        "201201",
        age=7,
        status="RA",
        borrower_assistance_status_code="F",
    ),
    monthly("", "201201", estimated_ltv="+999", mi_cancellation_indicator=" "),
    monthly("X10Q19999999", "201213"),
    *[monthly(None, "201201", status="5", servicer_name="Nameless Loans")] * 3,
    dict.fromkeys(monthly(None, None)),
]

UPDATES = [
    update(900_001, 9, monthly("X10Q10000001", "201005", age=3, status="0")),
    update(900_002, 2, monthly(" X10Q10000001", "201005", age=3, status="6")),
    update(900_003, 4, monthly("X10Q10000002", "201202", age=24, status="4")),
    update(900_003, 4, monthly("X10Q10000002", "201202", age=24, status="4")),
    update(900_005, 4, monthly("X11Q20000008", "201201", age=40, status="RA")),
    update(900_004, 4, monthly("X11Q20000008", "201201", age=2, status="RA")),
    update(900_006, 5, monthly(None, "201201")),
    update(900_007, 5, monthly("X10Q10000003", None)),
    update(900_008, 5, monthly("X10Q10000003", "soon")),
]

_LOAN = to_delimited_line("orig", make_origination("Y12Q30000001"))
_MONTH = to_delimited_line("perf", monthly("Y12Q30000001", "201210"))
_QUOTED_LINE = to_delimited_line(
    "orig",
    make_origination(
        "Y12Q30000002", credit_score="#7", seller_name='"Half \\ quoted', msa="\0x"
    ),
)
FILE_LINES = [
    *make_file_lines(
        1,
        "orig_2012.txt",
        [
            _LOAN,
            _LOAN,
            _QUOTED_LINE,
            "|" * 30,
            to_delimited_line("orig", make_origination("oops")),
        ],
    ),
    *make_file_lines(
        1,
        "perf_2012.txt",
        [_MONTH, "|" * 34, to_delimited_line("perf", monthly("Y12Q30000001", " "))],
    ),
    *make_file_lines(1, "perf_2012 (part=2)/é.txt", [_MONTH]),
    *make_file_lines(1, "notes.txt", ["no record at all"]),
    *make_file_lines(2, "ORIG_2012.txt", [_LOAN]),
    *make_file_lines(-3, "orig_2012.txt", [_LOAN]),
    *make_file_lines(-3, "perf_2012.txt", [_MONTH, ""]),
]

MODEL_LOANS = [
    make_model_loan(
        1,
        credit_score=640,
        orig_cltv=80,
        rate_spread=-0.35,
        orig_upb=110000.0,
        channel="",
    ),
    make_model_loan(
        1,
        target=1,
        rate_spread=-0.0,
        property_type="OTHER",
        loan_purpose="MISSING",
        num_units="it's",
    ),
    make_model_loan(
        2, target=None, orig_upb=1e15, occupancy_status=" P", property_state=""
    ),
    make_model_loan(3, "pilot", 1998, 1, credit_score=500, property_state=' "C,A" '),
    make_model_loan(
        4,
        "pilot",
        1998,
        0,
        property_state="\N{GRINNING FACE}\r\nx",
        any_forbearance=True,
    ),
    make_model_loan(
        5,
        "Train",
        2031,
        0,
        credit_score=900,
        vantage_score4=900,
        term_bucket="${java:version}",
    ),
]

TABLES = {
    "orig_raw": ORIGINATIONS,
    "perf_raw": PERFORMANCE_RECORDS,
    "perf_updates": UPDATES,
    "file_lines": FILE_LINES,
    "model_loans": MODEL_LOANS,
}
