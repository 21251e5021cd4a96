"""A hand-made set of batch files and a rate file; every row is invented for tests.

Each row pins one behaviour: exact copies in a file collapse, status is part of the
merge key, a later amount for a staged key is ignored, senders 0 and -1 are not
counted, base-currency rows need a quote from the base that day, only direct
same-day quotes convert, an empty operation id adds money but no count, two amounts
of one key in one file both stay, a NULL amount adds a count but no money, and bad
lines are quarantined.
"""

RATES_CSV = """currency_code,currency_code_with,date_update,currency_with_div
410,430,2022-10-01,0.5
410,420,2022-10-01,4.0
420,430,2022-10-01,1.25
430,410,2022-10-01,2.0
430,420,2022-10-01,0.75
430,450,2022-10-01,8.0
410,430,2022-10-02,0.25
410,430,2022-10-02,0.25
420,430,2022-10-02,
420,430,not-a-date,1.5
"""

HEADER = "operation_id,account_number_from,account_number_to,currency_code,country,status,transaction_type,amount,transaction_dt"

BATCH_1 = HEADER + """
a1,1,9,410,north,done,transfer,100,2022-10-01 00:00:00
a1,1,9,410,north,done,transfer,100,2022-10-01 00:00:00
a1,1,9,410,north,queued,transfer,100,2022-10-01 00:00:00
a2,1,9,410,north,done,transfer,-40,2022-10-01 23:59:59
a3,2,-1,410,north,done,transfer,200,2022-10-01 12:00:00
a4,0,9,410,north,done,transfer,999,2022-10-01 12:00:00
a5,-1,9,410,north,done,transfer,999,2022-10-01 12:00:00
b1,3,9,430,south,done,transfer,70,2022-10-01 08:00:00
c1,4,9,450,east,done,transfer,500,2022-10-01 09:00:00
,5,9,420,west,done,transfer,80,2022-10-01 10:00:00
x1,abc,9,410,north,done,transfer,5,2022-10-01 10:00:00
x2,1,9
"""

BATCH_2 = HEADER + """
a3,2,-1,410,north,done,transfer,777,2022-10-01 12:00:00
,5,9,420,west,done,transfer,80,2022-10-01 10:00:00
d1,6,9,420,west,done,transfer,8,2022-10-01 11:00:00
d1,6,9,420,west,done,transfer,16,2022-10-01 11:00:00
e1,1,9,410,north,done,transfer,400,2022-10-02 00:00:00
e2,7,9,410,north,done,transfer,,2022-10-02 01:00:00
b2,3,9,430,south,done,transfer,90,2022-10-02 08:00:00
"""

BATCH_3 = HEADER + """
f1,8,9,410,north,done,transfer,1000,2022-10-01 15:00:00
"""


def lines_frame(spark, files: dict[str, str]):
    """A frame of raw lines (file_name, line_no, line) from file texts."""
    rows = []
    for name, text in files.items():
        for i, line in enumerate(text.rstrip("\n").split("\n"), start=1):
            rows.append((name, i, line))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
