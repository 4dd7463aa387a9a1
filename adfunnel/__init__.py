"""Paid-marketing analytics for an online marketplace: funnels, costs, goals and segment demand."""
