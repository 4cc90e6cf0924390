"""Modular exponentiation and multiplication of large integers, which dominate the cost of ciphertext operations.

Uses the OpenSSL library that ``hashlib`` links to, which is many times faster than ``pow`` and needs no extra
dependencies on executors. Falls back to Python arithmetic, with identical results, if OpenSSL is unavailable.
"""

import ctypes
from collections.abc import Sequence
from ctypes import c_char_p, c_int, c_void_p
from functools import cache, reduce
from importlib import import_module

# Each function's return type, followed by its argument types.
_SIGNATURES = {
    "BN_CTX_new": (c_void_p,),
    "BN_CTX_free": (None, c_void_p),
    "BN_bin2bn": (c_void_p, c_char_p, c_int, c_void_p),
    "BN_bn2binpad": (c_int, c_void_p, c_char_p, c_int),
    "BN_clear_free": (None, c_void_p),
    "BN_mod_exp_mont_consttime": (c_int, *[c_void_p] * 6),
    "BN_MONT_CTX_new": (c_void_p,),
    "BN_MONT_CTX_set": (c_int, *[c_void_p] * 3),
    "BN_MONT_CTX_free": (None, c_void_p),
    "BN_to_montgomery": (c_int, *[c_void_p] * 4),
    "BN_mod_mul_montgomery": (c_int, *[c_void_p] * 5),
}


def mod_pow(base: int, exponent: int, modulus: int) -> int:
    """Compute ``pow(base, exponent, modulus)``, using OpenSSL when possible."""
    openssl = _load_openssl()
    if openssl is None or exponent < 1 or modulus < 3 or modulus % 2 == 0:
        return pow(base, exponent, modulus)
    encoded = [
        value.to_bytes((value.bit_length() + 7) // 8)
        for value in (0, base % modulus, exponent, modulus)
    ]
    bignums = [openssl.BN_bin2bn(data, len(data), None) for data in encoded]
    ctx = openssl.BN_CTX_new()
    buffer = ctypes.create_string_buffer(len(encoded[-1]))
    try:
        succeeded = (
            ctx
            and all(bignums)
            and openssl.BN_mod_exp_mont_consttime(*bignums, ctx, None)
        )
        if succeeded and openssl.BN_bn2binpad(bignums[0], buffer, len(buffer)) == len(
            buffer
        ):
            return int.from_bytes(buffer.raw)
        return pow(base, exponent, modulus)
    finally:
        openssl.BN_CTX_free(ctx)
        for bignum in bignums:
            openssl.BN_clear_free(bignum)


def mod_products(
    factors: Sequence[int], index_lists: Sequence[Sequence[int]], modulus: int
) -> list[int]:
    """Return the product of the ``factors`` selected by each index list, modulo ``modulus``."""
    lib = _load_openssl()
    if (
        lib
        and modulus > 2
        and modulus % 2
        and (products := _montgomery_products(lib, factors, index_lists, modulus))
    ):
        return products
    return [
        reduce(lambda acc, i: acc * factors[i] % modulus, indices, 1 % modulus)
        for indices in index_lists
    ]


def _montgomery_products(
    openssl: ctypes.CDLL,
    factors: Sequence[int],
    index_lists: Sequence[Sequence[int]],
    modulus: int,
) -> list[int] | None:
    """Compute the products, converting each factor to Montgomery form once to avoid division. ``None`` on failure."""
    n_bytes = (modulus.bit_length() + 7) // 8
    multiply = openssl.BN_mod_mul_montgomery
    values = (1, modulus, *(factor % modulus for factor in factors))
    acc, bn_mod, *bn_factors = bignums = [
        openssl.BN_bin2bn(value.to_bytes(n_bytes), n_bytes, None) for value in values
    ]
    ctx = openssl.BN_CTX_new()
    mont_ctx = openssl.BN_MONT_CTX_new()
    buffer = ctypes.create_string_buffer(n_bytes)
    products = []
    try:
        is_ready = (
            ctx
            and mont_ctx
            and all(bignums)
            and openssl.BN_MONT_CTX_set(mont_ctx, bn_mod, ctx)
        )
        if not (
            is_ready
            and all(
                openssl.BN_to_montgomery(factor, factor, mont_ctx, ctx)
                for factor in bn_factors
            )
        ):
            return None
        for indices in index_lists:
            statuses = (
                multiply(acc, acc, bn_factors[i], mont_ctx, ctx) for i in indices
            )
            succeeded = openssl.BN_bin2bn(b"\x01", 1, acc) and all(statuses)
            if not succeeded or openssl.BN_bn2binpad(acc, buffer, n_bytes) != n_bytes:
                return None
            products.append(int.from_bytes(buffer.raw))
        return products
    finally:
        openssl.BN_CTX_free(ctx)
        openssl.BN_MONT_CTX_free(mont_ctx)
        for bignum in bignums:
            openssl.BN_clear_free(bignum)


@cache
def _load_openssl() -> ctypes.CDLL | None:
    try:
        openssl = ctypes.CDLL(import_module("_hashlib").__file__)
        for name, (restype, *argtypes) in _SIGNATURES.items():
            function = getattr(openssl, name)
            function.restype, function.argtypes = restype, argtypes
    except (ImportError, AttributeError, OSError):
        return None
    return openssl
