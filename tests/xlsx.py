"""A tiny .xlsx workbook built in memory for reader tests (made-up content)."""

import io
import zipfile

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def tiny_workbook() -> bytes:
    sheet = (f'<worksheet xmlns="{_MAIN}"><sheetData>'
             '<row r="1"><c r="A1" t="inlineStr"><is><t>Titulo</t></is></c></row>'
             '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2" t="inlineStr"><is><t>data</t></is></c>'
             '<c r="D2" t="inlineStr"><is><t> valor </t></is></c></row>'
             '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="B3" t="inlineStr"><is><t>x</t></is></c>'
             '<c r="C3" s="1"><v>45721</v></c><c r="D3"><v>10</v></c></row>'
             '<row r="4"><c r="A4" t="inlineStr"><is><t>  </t></is></c></row>'
             '<row r="5"><c r="A5" t="inlineStr"><is><t>Sofa</t></is></c><c r="D5"><v>2.5</v></c></row>'
             '</sheetData></worksheet>')
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><sheets>'
                           '<sheet name="Capa" sheetId="1" r:id="rId2"/>'
                           '<sheet name="Dados" sheetId="2" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels":
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{_REL}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="rId2" Type="{_REL}/worksheet" Target="worksheets/sheet2.xml"/>'
            '</Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN}"><si><t>nome</t></si><si><t>Mesa</t></si></sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{_MAIN}"><cellXfs count="2"><xf numFmtId="0"/>'
                         '<xf numFmtId="14"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": sheet,
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_MAIN}"><sheetData/></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return buf.getvalue()
