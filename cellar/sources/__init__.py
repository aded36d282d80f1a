"""Readers for the laboratory tables, CSV sheets and saved models."""

from cellar.sources.tables import read_table, WINE_SAMPLES_SCHEMA
from cellar.sources.csv_scan import csv_scan
from cellar.sources.model_store import model_save, model_load

__all__ = ["read_table", "WINE_SAMPLES_SCHEMA", "csv_scan", "model_save", "model_load"]
