"""Supplementary offers outside the campaign rules, plus offer availability and conversion metrics."""
