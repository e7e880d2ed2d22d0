"""Jobs for financial statements, budget tracking, and customer and supplier analysis."""
