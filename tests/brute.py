"""Brute-force versions of loop calling and merging, written from the rules for small inputs."""

from __future__ import annotations

import math
from collections import defaultdict


def candidates(rows, presets):
    """rows: (sample, chrom, res, bin1, bin2, score); presets: res -> (threshold, min_dist, eps, min_samples)."""
    out = []
    for s, c, r, b1, b2, score in rows:
        t, md, _, _ = presets[r]
        if not math.isnan(score) and score >= t and b2 - b1 >= md:
            out.append((s, c, r, b1, b2, score))
    return out


def dbscan(rows, presets):
    """Cluster label (or None) and multiplicity per distinct candidate pixel."""
    cand = candidates(rows, presets)
    sets = defaultdict(lambda: defaultdict(int))
    for s, c, r, b1, b2, _ in cand:
        sets[(s, c, r)][(b1, b2)] += 1
    result = {}
    for key, pts in sets.items():
        _, _, eps, min_samples = presets[key[2]]
        pixels = sorted(pts)

        def near(p, q):
            return (p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2 <= eps * eps

        nbrs = {p: [q for q in pixels if near(p, q)] for p in pixels}
        core = {p for p in pixels if sum(pts[q] for q in nbrs[p]) >= min_samples}
        label = {}
        for p in sorted(core):
            if p in label:
                continue
            comp, stack = [], [p]
            seen = {p}
            while stack:
                x = stack.pop()
                comp.append(x)
                for y in nbrs[x]:
                    if y in core and y not in seen:
                        seen.add(y)
                        stack.append(y)
            lab = min(comp)[0] * 2**32 + min(comp)[1]
            for x in comp:
                label[x] = lab
        for p in pixels:
            if p in core:
                lab = label[p]
            else:
                touching = [label[q] for q in nbrs[p] if q in core]
                lab = min(touching) if touching else None
            result[(*key, *p)] = (pts[p], lab)
    return result


def loops(rows, presets):
    """BEDPE rows (sample, chr1, x1, x2, chr2, y1, y2, name, score, color, res) per cluster."""
    cand = candidates(rows, presets)
    labels = dbscan(rows, presets)
    groups = defaultdict(list)
    for s, c, r, b1, b2, score in cand:
        lab = labels[(s, c, r, b1, b2)][1]
        if lab is not None:
            groups[(s, c, r, lab)].append((b1, b2, score))
    out = []
    for (s, c, r, _), members in groups.items():
        bx = sum(m[0] for m in members) // len(members)
        by = sum(m[1] for m in members) // len(members)
        peak = max(m[2] for m in members)
        out.append((s, c, bx * r, bx * r + r, c, by * r, by * r + r, ".", round(peak, 5), "0,0,0", r))
    return out


def merge(loop_rows, tolerance):
    """Fold levels in ascending order per group; loop_rows: (group, level, chr1, x1, x2, chr2, y1, y2, id)."""
    by_group = defaultdict(lambda: defaultdict(list))
    for row in loop_rows:
        by_group[row[0]][row[1]].append(row)
    kept_ids = set()
    for levels in by_group.values():
        kept = []
        for level in sorted(levels):
            batch = levels[level]
            if not kept:
                kept.extend(batch)
                continue
            survivors = []
            for cand in batch:
                cx, cy = (cand[3] + cand[4]) / 2, (cand[6] + cand[7]) / 2
                close = any(
                    k[2] == cand[2] and k[5] == cand[5]
                    and math.hypot((k[3] + k[4]) / 2 - cx, (k[6] + k[7]) / 2 - cy) < tolerance
                    for k in kept
                )
                if not close:
                    survivors.append(cand)
            kept.extend(survivors)
        kept_ids.update(k[8] for k in kept)
    return kept_ids
