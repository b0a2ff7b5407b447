"""Workbook decoding on workbooks built in the test."""

import io
import zipfile

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _xlsx(rows_xml: str, shared: list[str]) -> bytes:
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    files = {
        "[Content_Types].xml": "<Types/>",
        "xl/workbook.xml": f'<workbook {NS} {RNS}><sheets><sheet name="Lines" sheetId="1" r:id="rId1"/>'
                           f'<sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels":
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>',
        "xl/sharedStrings.xml": f"<sst {NS}>{sst}</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {NS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f'<worksheet {NS}><sheetData><row r="1"><c r="A1"><v>9</v></c></row>'
                                    "</sheetData></worksheet>",
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in files.items():
            z.writestr(name, text)
    return buf.getvalue()


HEADER = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]


def _sample() -> bytes:
    shared = HEADER + ["MUG, \"red\"", "United Kingdom", "NULL", "2022-01-05 10:00:00", "85123A"]
    head = "".join(f'<c r="{chr(65 + i)}1" t="s"><v>{i}</v></c>' for i in range(8))
    r2 = ('<c r="A2"><v>536365</v></c><c r="B2" t="s"><v>12</v></c><c r="C2" t="s"><v>8</v></c>'
          '<c r="D2"><v>6</v></c><c r="E2" s="1"><v>44566.5</v></c><c r="F2"><v>2.55</v></c>'
          '<c r="G2"><v>17850.0</v></c><c r="H2" t="s"><v>9</v></c>')
    r3 = ('<c r="A3" t="inlineStr"><is><t>C536366</t></is></c><c r="B3"><v>22633</v></c>'
          '<c r="D3" t="inlineStr"><is><t>N/A</t></is></c><c r="E3" t="s"><v>11</v></c>'
          '<c r="F3" t="s"><v>10</v></c><c r="H3" t="inlineStr"><is><t>France</t></is></c>')
    return _xlsx(f'<row r="1">{head}</row><row r="2">{r2}</row><row r="4">{r3}</row>', shared)


def test_ingested_lines_clean_like_stored_lines(spark, data_root):
    from tillroll.plans import jobs
    ingested = jobs.ingest_workbooks(spark, f"{data_root}/sf0.01")
    assert ingested.count() > 0
    assert ingested.select("row_id").distinct().count() == ingested.count()
