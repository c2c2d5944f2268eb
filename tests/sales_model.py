"""The sales reports in plain Python, as loops over small tables, to compare Spark's results with.

Money is counted in whole cents. Every report returns its column names and its rows, in order where it has one.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, product

import pyarrow.parquet as pq

from tests.compare import TABLES

CAR_LINES = ("Classic Cars", "Vintage Cars")


def _by(rows: list[dict], key: str) -> dict:
    found = defaultdict(list)
    for row in rows:
        if row[key] is not None:
            found[row[key]].append(row)
    return found


def _nulls_first(row: tuple) -> tuple:
    return tuple((v is not None, v) if v is not None else (False,) for v in row[:2])


def _cents(value) -> int:
    return int(value * 100)


def _money(cents: int | None) -> float | None:
    return None if cents is None else cents / 100


class SalesModel:
    def __init__(self, tables: dict[str, list[dict]]):
        self.tables = tables
        self.orders_of = _by(tables["order_headers"], "customerNumber")
        self.lines_of = _by(tables["order_details"], "orderNumber")
        self.sales_of = _by(tables["order_details"], "productCode")
        self.clients_of = _by(tables["customers"], "salesRepEmployeeNumber")
        self.staff_of = _by(tables["employees"], "officeCode")
        self.customer = {c["customerNumber"]: c for c in tables["customers"]}
        self.order = {o["orderNumber"]: o for o in tables["order_headers"]}
        self.office = {f["officeCode"]: f for f in tables["offices"]}
        self.amounts_of = defaultdict(list)
        for p in tables["payments"]:
            self.amounts_of[p["customerNumber"]].append(_cents(p["amount"]))

    @classmethod
    def read(cls, folder: str) -> SalesModel:
        return cls({name: pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist() for name in TABLES})

    def _sold_to(self, clients: list[dict]) -> tuple[int, int, int | None]:
        """Clients, their orders, and their payments, added once for each order; None without any."""
        orders = [o["customerNumber"] for c in clients for o in self.orders_of[c["customerNumber"]]]
        paid = [amount for number in orders for amount in self.amounts_of[number]]
        return len(clients), len(orders), sum(paid) if paid else None

    def _unwound(self, number: int, unordered: bool, outer: bool = True) -> tuple[int, int]:
        """What was ordered and paid over all combinations of a customer's lines and payments.

        With `outer`, an order without lines and a customer without payments still take part once. `unordered` tells
        whether payments count for a customer who never ordered.
        """
        nothing = [0] if outer else []
        lines = []
        for order in self.orders_of[number]:
            lines += [d["quantityOrdered"] * _cents(d["priceEach"]) for d in self.lines_of[order["orderNumber"]]] or nothing
        payments = self.amounts_of[number] or nothing
        if not self.orders_of[number]:
            lines, payments = nothing, payments if unordered else nothing
        ordered = paid = 0
        for value, amount in product(lines, payments):
            ordered, paid = ordered + value, paid + amount
        return ordered, paid

    def customers_without_orders(self):
        return ["customerNumber", "customerName"], sorted(
            (n, c["customerName"]) for n, c in self.customer.items() if not self.orders_of[n])

    customers_without_orders_doc = customers_without_orders

    def employee_sales(self):
        return ["employeeNumber", "firstName", "lastName", "NbCustomers", "NbOrders", "TtAmount"], [
            (e["employeeNumber"], e["firstName"], e["lastName"], clients, orders, _money(paid))
            for e in self.tables["employees"] for clients, orders, paid in [self._sold_to(self.clients_of[e["employeeNumber"]])]]

    def employee_sales_doc(self):
        names = ["employeeNumber", "firstName", "lastName", "numberOfCustomers", "numberOfOrders", "totalOrderAmount"]
        return names, sorted((*row[:5], row[5] or 0) for row in self.employee_sales()[1])

    def _clients_of_staff(self, staff: list[dict]) -> list[dict]:
        return [c for e in staff for c in self.clients_of[e["employeeNumber"]]]

    def office_sales(self):
        rows = []
        for code, office in self.office.items():
            clients = self._clients_of_staff(self.staff_of[code])
            count, orders, paid = self._sold_to(clients)
            abroad = sum(c["country"] is not None and c["country"] != office["country"] for c in clients)
            rows.append((code, office["city"], office["country"], count, orders, _money(paid), abroad))
        return ["officeCode", "city", "country", "NbCustomers", "NbOrder", "TtAmount", "customersFromDifferentCountry"], rows

    def office_sales_doc(self):
        groups = defaultdict(list)
        for e in self.tables["employees"]:
            groups[e["officeCode"] if e["officeCode"] in self.office else None].append(e)
        rows = []
        for code, staff in groups.items():
            office, clients = self.office.get(code, {}), self._clients_of_staff(staff)
            count, orders, paid = self._sold_to(clients)
            abroad = sum(code is None or c["country"] != office["country"] for c in clients)
            rows.append((code, office.get("city"), office.get("country"), count, orders, _money(paid or 0), abroad))
        names = ["officeCode", "city", "officeCountry", "numberOfCustomers", "numberOfOrders", "totalOrderAmount"]
        return [*names, "customersFromDifferentCountry"], sorted(rows, key=_nulls_first)

    def _product_sales(self, documents: bool) -> list[tuple]:
        rows = []
        for p in self.tables["products"]:
            lines = self.sales_of[p["productCode"]]
            known = [d for d in lines if d["orderNumber"] in self.order]
            lines = known if documents else lines
            orders = {d["orderNumber"] for d in known}
            buyers = {self.order[o]["customerNumber"] for o in orders} - {None}
            if lines or not documents:
                quantity = sum(d["quantityOrdered"] for d in lines) if lines else None
                rows.append((p["productCode"], p["productName"], len(orders), quantity, len(buyers)))
        return sorted(rows)

    def product_sales(self):
        return ["productCode", "productName", "NbOrder", "TtQuantity", "NbDistinctCustomers"], self._product_sales(False)

    def product_sales_doc(self):
        names = ["productCode", "productName", "numberOfOrders", "totalQuantityOrdered", "numberOfDistinctCustomers"]
        return names, self._product_sales(True)

    def _country_sales(self, unordered: bool) -> list[tuple]:
        found = defaultdict(lambda: [0, 0, 0])
        for number, customer in self.customer.items():
            ordered, paid = self._unwound(number, unordered)
            for i, value in enumerate((len(self.orders_of[number]), ordered, paid)):
                found[customer["country"]][i] += value
        return sorted(((c, n, _money(v), _money(p)) for c, (n, v, p) in found.items()), key=_nulls_first)

    def country_sales(self):
        return ["country", "NbOrders", "TotalOrderAmount", "TotalPaidAmount"], self._country_sales(True)

    def country_sales_doc(self):
        return ["country", "numberOfOrders", "totalOrderAmount", "totalPaidAmount"], self._country_sales(False)

    def _cells(self, documents: bool) -> dict[tuple, list[int]]:
        """Per (product line, country) the orders of all lines sold there; documents leave out what has no customer."""
        cells = defaultdict(list)
        for p in self.tables["products"]:
            for line in self.sales_of[p["productCode"]] or [{"orderNumber": None}]:
                order = self.order.get(line["orderNumber"])
                buyer = self.customer.get(order["customerNumber"]) if order else None
                if buyer or not documents:
                    cells[p["productLine"], buyer and buyer["country"]] += [order["orderNumber"]] if order else []
        if documents:
            cells |= {(line, "None"): [] for line, _ in list(cells)}
        return cells

    def line_country_orders(self):
        rows = [(*cell, len(set(orders))) for cell, orders in self._cells(False).items()]
        return ["productLine", "country", "NbOrders"], sorted(rows, key=_nulls_first)

    def car_line_orders_doc(self):
        rows = [(*cell, len(set(orders))) for cell, orders in self._cells(True).items() if cell[0] in CAR_LINES]
        return ["productLine", "country", "numberOfOrders"], sorted(rows, key=_nulls_first)

    def _line_payments(self, documents: bool) -> list[tuple]:
        def paid(order: int) -> int:
            number = self.order[order]["customerNumber"]
            return sum(self.amounts_of[number]) if number in self.customer else 0

        rows = [(*cell, _money(sum(map(paid, orders)))) for cell, orders in self._cells(documents).items()]
        return sorted(rows, key=_nulls_first)

    def line_country_payments(self):
        return ["productLine", "country", "TotalAmount"], self._line_payments(False)

    def line_country_payments_doc(self):
        return ["productLine", "country", "totalPaidAmount"], self._line_payments(True)

    def _margins(self, documents: bool) -> list[tuple]:
        rows = []
        for p in self.tables["products"]:
            lines = [d for d in self.sales_of[p["productCode"]] if not documents or d["orderNumber"] in self.order]
            if lines:
                margin = Fraction(sum(_cents(d["priceEach"]) - _cents(p["buyPrice"]) for d in lines), 100 * len(lines))
                rows.append((-margin, p["productCode"], p["productName"]))
        return [(code, name, float(-margin)) for margin, code, name in sorted(rows)[:10]]

    def top_margin_products(self):
        return ["productCode", "productName", "marge_moy"], self._margins(False)

    def top_margin_products_doc(self):
        return ["productCode", "productName", "averageMargin"], self._margins(True)

    def _losses(self, documents: bool):
        rows = []
        for p in self.tables["products"]:
            for d in self.sales_of[p["productCode"]]:
                buyer = self.customer.get(self.order.get(d["orderNumber"], {}).get("customerNumber"), {})
                if d["priceEach"] < p["buyPrice"] and (buyer or not documents):
                    who = buyer.get("customerName"), buyer.get("customerNumber")
                    rows.append((p["productCode"], p["productName"], *who, d["priceEach"], p["buyPrice"]))
        return ["productCode", "productName", "customerName", "customerNumber", "priceEach", "buyPrice"], rows

    def loss_sales(self):
        return self._losses(False)

    def loss_sales_doc(self):
        return self._losses(True)

    def _overpayers(self, outer: bool) -> list[tuple]:
        rows = []
        for number, customer in sorted(self.customer.items()):
            ordered, paid = self._unwound(number, False, outer)
            if paid > ordered:
                rows.append((number, customer["customerName"], _money(paid), _money(ordered)))
        return rows

    def fanout_overpayers(self):
        return ["customerNumber", "customerName", "mt_tot_paye", "mt_tot_achats"], self._overpayers(False)

    def unwound_overpayers_doc(self):
        return ["customerNumber", "customerName", "totalPaid", "totalPurchased"], self._overpayers(True)

    def _value(self, orders: list[dict]) -> int:
        return sum(d["quantityOrdered"] * _cents(d["priceEach"]) for o in orders for d in self.lines_of[o["orderNumber"]])

    def employee_order_value(self):
        rows = []
        for e in self.tables["employees"]:
            clients = self.clients_of[e["employeeNumber"]]
            orders = [o for c in clients for o in self.orders_of[c["customerNumber"]]]
            rows.append((e["employeeNumber"], e["firstName"], e["lastName"], len(clients), len(orders), _money(self._value(orders))))
        return ["employeeNumber", "firstName", "lastName", "NbCustomers", "NbOrders", "orderValue"], rows

    def office_order_value(self):
        rows = []
        for *office, clients, count, _, abroad in self.office_sales()[1]:
            staff = self._clients_of_staff(self.staff_of[office[0]])
            value = self._value([o for c in staff for o in self.orders_of[c["customerNumber"]]])
            rows.append((*office, clients, count, _money(value), abroad))
        return ["officeCode", "city", "country", "NbCustomers", "NbOrders", "orderValue", "customersFromDifferentCountry"], rows

    def order_settlement(self):
        dated = defaultdict(list)
        for p in self.tables["payments"]:
            dated[p["customerNumber"]].append((p["paymentDate"], _cents(p["amount"])))
        rows = []
        for number, orders in self.orders_of.items():
            earlier, sums = 0, []
            for day in sorted({d for d, _ in dated[number]}):
                sums.append((day, sum(amount for d, amount in dated[number] if d <= day)))
            for o in sorted(orders, key=lambda o: (o["orderDate"], o["orderNumber"])):
                value = self._value([o])
                paid = min(max(sum(self.amounts_of[number]) - earlier, 0), value)
                settled = [day for day, upto in sums if upto >= earlier + value] if value and paid == value else []
                rows.append((o["orderNumber"], number, o["orderDate"], _money(value), _money(paid), _money(value - paid), min(settled, default=None)))
                earlier += value
        return ["orderNumber", "customerNumber", "orderDate", "orderValue", "paidAmount", "openAmount", "settledOn"], rows

    def customers_over_credit_limit(self):
        rows = []
        for number, c in self.customer.items():
            balance = self._value(self.orders_of[number]) - sum(self.amounts_of[number])
            if c["creditLimit"] is not None and balance > _cents(c["creditLimit"]):
                rows.append((number, c["customerName"], c["creditLimit"], _money(balance)))
        return ["customerNumber", "customerName", "creditLimit", "balance"], rows

    def products_bought_together(self):
        together, sold = defaultdict(Counter), Counter()
        for number in self.order:
            codes = {d["productCode"] for d in self.lines_of[number]}
            sold.update(codes)
            for a, b in combinations(codes, 2):
                together[a][b] += 1
                together[b][a] += 1
        rows = []
        for code, others in together.items():
            best = sorted(others.items(), key=lambda x: (-x[1], x[0]))[:5]
            rows += [(code, i, other, n, n / sold[code]) for i, (other, n) in enumerate(best, 1)]
        return ["productCode", "rank", "otherProductCode", "ordersTogether", "share"], rows

    def product_line_sheets(self):
        cells = defaultdict(lambda: defaultdict(lambda: [set(), 0]))
        for p in self.tables["products"]:
            for d in self.sales_of[p["productCode"]]:
                buyer = self.customer.get(self.order.get(d["orderNumber"], {}).get("customerNumber"))
                if buyer:
                    for part in ((0, "All"), (1, buyer["country"] is not None, buyer["country"])):
                        cell = cells[p["productLine"]][part]
                        cell[0].add(d["orderNumber"])
                        cell[1] += d["quantityOrdered"] * _cents(d["priceEach"])
        rows = [(line, [(part[-1], len(orders), _money(value)) for part, (orders, value) in sorted(found.items(), key=lambda x: x[0])])
                for line, found in cells.items()]
        return ["productLine", "countries"], rows

    def employee_customers_abroad(self):
        rows = []
        for e in self.tables["employees"]:
            office = self.office.get(e["officeCode"])
            clients = sorted(self.clients_of[e["employeeNumber"]], key=lambda c: c["customerNumber"])
            abroad = [(c["customerNumber"], c["customerName"], c["country"]) for c in clients if not office or c["country"] != office["country"]]
            rows.append((e["employeeNumber"], office and office["country"], len(clients), abroad))
        return ["employeeNumber", "officeCountry", "numberOfCustomers", "customersAbroad"], rows

    def country_spellings(self):
        counts = [Counter(r["country"] for r in self.tables[name] if r["country"] is not None) for name in ("customers", "offices")]
        return ["spelling", "country", "customerRows", "officeRows"], [
            (s, clean_country(s), counts[0][s], counts[1][s]) for s in counts[0] | counts[1]]


def clean_country(spelling: str) -> str:
    name = spelling.replace(".", "").strip().upper()
    return {"DEUTSCHLAND": "GERMANY", "ESPAÑA": "SPAIN"}.get(name, name)
