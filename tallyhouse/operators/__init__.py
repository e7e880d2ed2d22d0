"""Generic DataFrame operators, independent of account numbers, codes and the chart of accounts."""
