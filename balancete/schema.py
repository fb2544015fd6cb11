"""Column names, status values and the mapping between stored and working names.

Stored tables keep the names of the budgeting system that produced them
(Portuguese, as the users know them).  Inside the library every frame uses the
English working names below; the mapping is applied once at the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

COMMITTED = "committed"
PENDING = "pending"

# The one statement group the income statement reports.
INCOME_STATEMENT_GROUP = "DRG"

# Depths the statement page offers.
MIN_DEPTH = 1
MAX_DEPTH = 4

# Placeholder the entry form shows before a choice is made.
NOT_CHOSEN = "Selecione"

# Stored hierarchy column -> working name.
HIERARCHY_COLUMNS = {
    "source_pos": "source_pos",
    "sk_hierarquia_dre": "hierarchy_key",
    "cd_conta_contabil_dre": "account_code",
    "cd_centro_custo_dre": "cost_center",
    "sg_grupo_principal_dre": "statement_group",
    "id_nivel_dre": "level",
    "id_ordem_prm": "line_order",
    "ds_grupo_nivel_dre": "line_label",
}

# Stored ledger column -> working name.
LEDGER_COLUMNS = {
    "entry_id": "entry_id",
    "status": "status",
    "data": "entry_date",
    "sk_hierarquia_dre": "hierarchy_key",
    "cod_conta_contabil_pn": "account_code",
    "desc_conta_contabil_pn": "account_desc",
    "cod_centro_custo": "cost_center",
    "saldo": "amount",
    "created_at": "created_at",
}

# Stored entry-form request column -> working name.
REQUEST_COLUMNS = {
    "request_id": "request_id",
    "session_id": "session_id",
    "form": "form",
    "submitted_at": "submitted_at",
    "received_at": "received_at",
    "data": "entry_date",
    "cod_centro_custo": "cost_center",
    "cod_conta_contabil_pn": "account_code",
    "sk_hierarquia_dre": "hierarchy_key",
    "saldo": "amount",
}

# Headers of the ledger CSV export, in file order, -> working name.
CSV_HEADERS = {
    "Data": "entry_date",
    "sk_hierarquia_dre": "hierarchy_key",
    "Cod. Conta Contábil PN": "account_code",
    "Desc. Conta Contábil PN": "account_desc",
    "Cod. Centro Custo": "cost_center",
    "Saldo": "amount",
}

# Raw text columns of imported CSV lines, in header order.
CSV_TEXT_COLUMNS = ["data_txt", "sk_txt", "conta_txt", "desc_txt", "centro_txt", "saldo_txt"]

HIERARCHY_WORKING = list(HIERARCHY_COLUMNS.values())
LEDGER_WORKING = list(LEDGER_COLUMNS.values())

AMOUNT_TYPE = "decimal(18,2)"


def rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the columns of ``mapping`` that ``df`` has; other columns pass through."""
    present = {src: dst for src, dst in mapping.items() if src in df.columns and src != dst}
    return df.withColumnsRenamed(present) if present else df


def reverse(mapping: dict[str, str]) -> dict[str, str]:
    return {dst: src for src, dst in mapping.items()}
