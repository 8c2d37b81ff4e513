"""Inputs: warehouse tables, the landing-area listing, sheet grids, workbooks."""
