"""Column expressions shared by the operators: positions, images, decimals, keys."""
