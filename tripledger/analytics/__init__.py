"""Grouping, bundle analysis and estimation across clients, providers and addresses."""
