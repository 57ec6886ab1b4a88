"""Readers for the stored ledger, statement files and bank feed pages."""
