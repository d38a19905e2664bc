"""Domain logic for sales, energy and ports, with check SQL beside each module."""
